SELECT transaction_id, sale.product_id, transaction_ts, sale.unit_price,
       version_no, listed.unit_price AS list_price, unit_cost,
       (${exact(total_amount)} - quantity * ${exact(unit_cost)})::DOUBLE AS margin
FROM ${silver_transactions} AS sale
LEFT JOIN ${product_history} AS listed
    ON listed.product_id = sale.product_id
   AND transaction_ts >= coalesce(valid_from, '-infinity')
   AND transaction_ts < coalesce(valid_to, 'infinity')
