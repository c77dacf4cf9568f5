SELECT nationality, gender, count(*) AS count
FROM accepted
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
