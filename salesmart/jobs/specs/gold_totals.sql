SELECT '$1' AS table_name, count(*) AS row_count, $3 AS column_count,
       coalesce(sum(${exact($2)}), 0)::DOUBLE AS revenue
FROM ${$1}
