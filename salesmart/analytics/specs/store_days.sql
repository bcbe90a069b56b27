SELECT store_id, transaction_date, ${revenue} AS revenue FROM ${silver_transactions} GROUP BY ALL
