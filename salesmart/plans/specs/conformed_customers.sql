SELECT * REPLACE (
    ${title_case(first_name)} AS first_name,
    ${title_case(last_name)} AS last_name,
    coalesce(${title_case(gender)}, 'Unknown') AS gender,
    coalesce(age, nullif(${mean_age}, 0), 35) AS age,
    coalesce(${title_case(city)}, 'Unknown') AS city,
    coalesce(upper(${tidy_spaces(state)}), 'NA') AS state,
    ${parsed_date(signup_date)} AS signup_date
)
FROM $1
