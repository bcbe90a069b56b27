WITH sales AS ${silver_transactions}
SELECT * FROM ${enriched(sales)}
