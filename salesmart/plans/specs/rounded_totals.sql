SELECT transaction_id, total_amount,
       if(isfinite(total_amount), round(${as_written(total_amount)}, 2), NULL)::DOUBLE AS rounded_total
FROM raw_transactions
