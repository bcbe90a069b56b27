SELECT '$1' AS table_name, row_number() OVER (ORDER BY $4, $2)::INTEGER AS row_no,
       $2::VARCHAR AS row_key, $3 AS revenue
FROM ${$1}
QUALIFY row_no <= 10
