SELECT year_month, count(DISTINCT customer_id) AS buyers, count(DISTINCT product_id) AS products
FROM ${silver_transactions}
GROUP BY ALL
