SELECT transaction_id, store_id, store_name, store_type, region, store_city, store_state FROM ${sales_enriched}
