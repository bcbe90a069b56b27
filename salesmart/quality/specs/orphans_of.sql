SELECT '$1' AS dimension, $1_id AS record_id,
       if(record_id IN (SELECT $1_id FROM raw_$1s), 'rejected', 'unknown') AS cause,
       count(*) AS orders_count, ${revenue}::DOUBLE AS revenue, min(transaction_date) AS first_sale_date
FROM ${silver_transactions}
ANTI JOIN ${silver_$1s} USING ($1_id)
GROUP BY record_id
