SELECT *, sold_at::DATE AS transaction_date FROM ${sale_times}
