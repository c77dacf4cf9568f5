WITH aged AS (
    SELECT id, age AS old_age,
           try_cast(regexp_extract(birthday, '^\d{4}-\d{2}-\d{2}') AS DATE) AS born,
           round((DATE '2024-01-31' - born) / 365)::INT AS new_age
    FROM stored_profiles
)
SELECT id, old_age, coalesce(new_age, old_age) AS age,
       CASE
           WHEN new_age IS NULL THEN 'no_birthday'
           WHEN new_age < 18 THEN 'under_age'
           WHEN new_age = old_age THEN 'unchanged'
           ELSE 'updated'
       END AS status
FROM aged
