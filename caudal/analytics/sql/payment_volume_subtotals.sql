SELECT (3 - grouping(merchant_country) - grouping(merchant_category) - grouping(channel))::INT AS detail_level,
       currency, merchant_country, merchant_category, channel, count(*) AS payment_count,
       sum(amount)::DECIMAL(28, 2) AS paid_amount, count(DISTINCT user_id) AS user_count
FROM approved_payments
GROUP BY currency, ROLLUP (merchant_country, merchant_category, channel)
