SELECT store_id,
       ${title_case(store_name)} AS store_name,
       ${title_case(store_type)} AS store_type,
       ${title_case(city)} AS city,
       upper(${tidy_spaces(state)}) AS state,
       coalesce(${title_case(region)}, 'Unknown') AS region,
       ${parsed_date(open_date)} AS open_date
FROM ${least_copies(raw_stores, store_id)}
