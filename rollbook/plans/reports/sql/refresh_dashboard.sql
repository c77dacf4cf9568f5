SELECT 'nationality_gender' AS report, nationality, gender, NULL::VARCHAR AS email_domaine,
       count(*) AS count, NULL::INT AS average_age, NULL::DOUBLE AS share
FROM analytics_docs
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY nationality, gender
UNION ALL
SELECT 'average_age', NULL, label, NULL, NULL,
       (SELECT trunc(avg(age))::INT FROM analytics_docs
        WHERE label = 'All' OR gender = lower(label)), NULL
FROM (VALUES ('All'), ('Male'), ('Female')) AS lines(label)
UNION ALL
SELECT 'email_domain', NULL, NULL, email_domaine, count(*), NULL, count(*) / sum(count(*)) OVER ()
FROM analytics_docs
WHERE email_domaine IS NOT NULL
GROUP BY email_domaine
