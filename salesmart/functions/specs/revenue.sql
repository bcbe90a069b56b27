sum(${exact(total_amount)})
