SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM ${silver_transactions} GROUP BY ALL
