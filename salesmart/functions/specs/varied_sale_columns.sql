concat_ws(',',
    ${name_if_varied(transaction_ts)}, ${name_if_varied(customer_id)}, ${name_if_varied(store_id)},
    ${name_if_varied(product_id)}, ${name_if_varied(quantity)}, ${name_if_varied(unit_price)},
    ${name_if_varied(discount_pct)}, ${name_if_varied(total_amount)},
    ${name_if_varied(payment_method)}, ${name_if_varied(sales_channel)}
)
