SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM transaction_updates
