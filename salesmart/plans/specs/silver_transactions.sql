WITH chosen AS ${chosen_sale_copies}
SELECT * FROM ${conformed_transactions(chosen)}
