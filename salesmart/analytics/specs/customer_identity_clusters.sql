WITH RECURSIVE accounts AS MATERIALIZED (
    SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, age,
           nullif(nullif(city, ''), 'Unknown') AS city, signup_date
    FROM ${silver_customers}
),
-- With at most one detail different, one of two separate pairs of details is equal.
candidates AS (
    SELECT a, b FROM accounts AS a JOIN accounts AS b USING (first_name, last_name)
    UNION SELECT a, b FROM accounts AS a JOIN accounts AS b USING (city, signup_date)
),
links AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id AS other_id
    FROM candidates
    WHERE if(a.first_name = b.first_name, 1, 0) + if(a.last_name = b.last_name, 1, 0) + if(a.age = b.age, 1, 0)
        + if(a.city = b.city, 1, 0) + if(a.signup_date = b.signup_date, 1, 0) >= 4
),
reached AS (
    SELECT customer_id AS origin, customer_id FROM accounts
    UNION SELECT origin, other_id FROM reached JOIN links USING (customer_id)
)
SELECT origin AS customer_id, min(reached.customer_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY origin
