-- Of two numbers with at most 2 places, to 2 places. In integers, because decimals would divide as doubles.
CAST(sign($1) * sign($2) * (
    (200 * abs(CAST(100 * $1 AS HUGEINT)) + abs(CAST(100 * $2 AS HUGEINT)))
    // nullif(2 * abs(CAST(100 * $2 AS HUGEINT)), 0)
) AS DOUBLE) / 100
