SELECT * FROM ${silver_columns(transactions)}
UNION ALL ${silver_columns(products)}
UNION ALL ${silver_columns(customers)}
UNION ALL ${silver_columns(stores)}
