${null_counts(transactions, raw_transactions)}
UNION ALL ${null_counts(products, raw_products)}
UNION ALL ${null_counts(customers, raw_customers)}
UNION ALL ${null_counts(stores, raw_stores)}
