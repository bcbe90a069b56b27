SELECT product_id, max(transaction_date) AS last_purchase_date FROM ${silver_transactions} GROUP BY ALL
