WITH dated AS (
    SELECT id, nationality,
           try_cast(regexp_extract(birthday, '^\d{4}-\d{2}-\d{2}') AS DATE) AS born,
           try_cast(regexp_extract(inscription, '^\d{4}-\d{2}-\d{2}') AS DATE) AS registered_on
    FROM stored_profiles
)
SELECT id, nationality, registered_on,
       (born + INTERVAL 18 YEAR)::DATE + (strftime(born, '%m-%d') = '02-29')::INT AS adult_on,
       (adult_on - registered_on)::INT AS days_early
FROM dated
WHERE registered_on < adult_on
