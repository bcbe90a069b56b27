SELECT *
FROM (
    SELECT * REPLACE (
        ${title_case(product_name)} AS product_name,
        coalesce(${title_case(category)}, 'Unknown') AS category,
        coalesce(${title_case(subcategory)}, 'Unknown') AS subcategory,
        if(isfinite(unit_cost), round(${as_written(unit_cost)}, 2), 0)::DOUBLE AS unit_cost,
        if(isfinite(unit_price), round(${as_written(unit_price)}, 2), 0)::DOUBLE AS unit_price
    )
    FROM $1
)
WHERE unit_price > 0
