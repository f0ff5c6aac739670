SELECT event_date, layer, avg(rejection_rate) AS rejection_rate
FROM rejection_rate_by_layer
GROUP BY ALL
