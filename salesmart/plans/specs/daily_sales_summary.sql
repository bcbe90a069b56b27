WITH sales AS ${silver_transactions}
SELECT * FROM ${days_of(sales)}
