WITH leaves AS (
    SELECT unnest([
        'gender', 'name.title', 'name.first', 'name.last', 'location.street.number',
        'location.street.name', 'location.city', 'location.state', 'location.country',
        'location.postcode', 'email', 'login.uuid', 'login.username', 'dob.date', 'dob.age',
        'registered.date', 'registered.age', 'phone', 'cell', 'nat'
    ]) AS field
),
readings AS (
    SELECT field, profile,
           CASE
               WHEN field IN ('location.street.number', 'dob.age', 'registered.age')
               THEN try_cast(regexp_extract(profile -> ('$.' || field), '^-?\d+$') AS INT)::VARCHAR
               ELSE profile ->> ('$.' || field)
           END AS value
    FROM leaves LEFT JOIN (SELECT profile FROM profiles WHERE position = 0) ON true
)
SELECT field, count(profile) AS profiles, count(profile) - count(value) AS missing,
       count(*) FILTER (trim(value, ' ') = '') AS blank, count(DISTINCT value) AS distinct_values
FROM readings
GROUP BY field
