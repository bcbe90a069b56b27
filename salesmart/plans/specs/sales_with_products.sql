SELECT transaction_id, product_id, product_name, category, subcategory, unit_cost FROM ${sales_enriched}
