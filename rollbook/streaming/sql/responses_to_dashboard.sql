WITH fetched AS (
    SELECT profile, try_cast(regexp_extract(profile.dob.date, '^\d{4}-\d{2}-\d{2}') AS DATE) AS born
    FROM (SELECT body.results[1] AS profile FROM api_responses)
),
collection AS (
    SELECT profile.gender AS gender, profile.nat AS nationality,
           string_split(profile.email, '@')[2] AS email_domaine,
           round((DATE '2024-01-31' - born) / 365) AS age
    FROM fetched
    WHERE profile.login.uuid IS NOT NULL AND age >= 18
)
SELECT 'nationality_gender' AS report, nationality, gender, NULL::VARCHAR AS email_domaine,
       count(*) AS count, NULL::INT AS average_age, NULL::DOUBLE AS share
FROM collection
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY nationality, gender
UNION ALL
SELECT 'average_age', NULL, label, NULL, NULL,
       (SELECT trunc(avg(age))::INT FROM collection
        WHERE label = 'All' OR gender = lower(label)), NULL
FROM (VALUES ('All'), ('Male'), ('Female')) AS lines(label)
UNION ALL
SELECT 'email_domain', NULL, NULL, email_domaine, count(*), NULL, count(*) / sum(count(*)) OVER ()
FROM collection
WHERE email_domaine IS NOT NULL
GROUP BY email_domaine
