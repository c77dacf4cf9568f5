SELECT nationality, gender, count(*) AS count,
       row_number() OVER (ORDER BY nationality, gender) AS position
FROM analytics_docs
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY nationality, gender
