SELECT *, (row_number() OVER (ORDER BY event_date, layer))::INT AS chart_position
FROM rejection_rate_by_layer
WHERE event_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND layer IN ('Bronze', 'Silver')
