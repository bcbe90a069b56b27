SELECT year_month, store_id, ${revenue}::DOUBLE AS revenue FROM ${silver_transactions} GROUP BY ALL
