WITH valid AS ${conformed_transactions(transaction_updates)}
SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM ${enriched(valid)}
