SELECT nationality, gender, count(*) AS count, count(*) FILTER (is_added) AS added,
       trunc(avg(age))::INT AS average_age
FROM (
    SELECT nationality, gender, age, false AS is_added FROM analytics_docs
    UNION ALL
    SELECT nationality, gender, age, true FROM accepted
)
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
