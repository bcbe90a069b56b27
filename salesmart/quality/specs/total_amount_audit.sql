SELECT transaction_id, transaction_date, store_id, total_amount,
       due::DOUBLE AS expected_amount, (paid - due)::DOUBLE AS difference
FROM (SELECT *, ${exact(total_amount)} AS paid, ${amount_due} AS due FROM ${silver_transactions})
WHERE abs(paid - due) > 0.01
