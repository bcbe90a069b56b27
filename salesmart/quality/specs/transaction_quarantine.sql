SELECT * EXCLUDE copy_no,
       CASE WHEN transaction_id IS NULL THEN 'missing_id'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN customer_id IS NULL OR store_id IS NULL OR product_id IS NULL THEN 'missing_reference'
            WHEN ${parsed_timestamp(transaction_ts)} IS NULL THEN 'bad_timestamp'
            WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN coalesce(${finite(unit_price)}, 0) <= 0 THEN 'bad_price'
       END AS reason
FROM ${numbered_copies(raw_transactions, transaction_id)}
WHERE reason IS NOT NULL
