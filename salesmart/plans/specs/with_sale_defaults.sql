SELECT * REPLACE (
    coalesce(quantity, 1) AS quantity,
    coalesce(${finite(unit_price)}, 0) AS unit_price,
    coalesce(${finite(discount_pct)}, 0) AS discount_pct,
    ${finite(total_amount)} AS total_amount
)
FROM $1
