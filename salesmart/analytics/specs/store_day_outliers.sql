WITH days AS (
    -- Two more places leave room for a mean of the middle two, twice.
    SELECT *, median(revenue::DECIMAL(28, 4)) OVER (PARTITION BY store_id) AS usual FROM ${store_days}
),
spread AS (SELECT *, median(abs(revenue - usual)) OVER (PARTITION BY store_id) AS deviation FROM days)
SELECT store_id, transaction_date, revenue::DOUBLE AS daily_revenue, usual::DOUBLE AS median_revenue,
       deviation::DOUBLE AS median_deviation, (revenue - usual)::DOUBLE / deviation::DOUBLE AS score
FROM spread
WHERE deviation > 0 AND abs(revenue - usual) > 6 * deviation
