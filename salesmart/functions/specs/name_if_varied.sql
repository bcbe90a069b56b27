CASE WHEN count(DISTINCT [$1]) > 1 THEN '$1' END
