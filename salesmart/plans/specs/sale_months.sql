SELECT *, strftime(sold_at, '%Y-%m') AS year_month FROM ${sale_times}
