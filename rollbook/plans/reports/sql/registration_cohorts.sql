WITH dated AS (
    SELECT *, try_cast(regexp_extract(inscription, '^\d{4}-\d{2}-\d{2}') AS DATE) AS joined
    FROM stored_profiles
),
months AS (
    SELECT nationality, date_trunc('month', joined)::DATE AS cohort_month,
           count(*) AS registered, trunc(avg(age))::INT AS average_age
    FROM dated
    WHERE nationality IS NOT NULL AND joined IS NOT NULL
    GROUP BY ALL
)
SELECT own.nationality, own.cohort_month, own.registered,
       sum(own.registered) OVER (
           PARTITION BY own.nationality ORDER BY own.cohort_month
       )::BIGINT AS cumulative,
       coalesce(earlier.registered, 0) AS year_before, own.average_age
FROM months AS own
LEFT JOIN months AS earlier
    ON earlier.nationality = own.nationality
    AND earlier.cohort_month + INTERVAL 1 YEAR = own.cohort_month
