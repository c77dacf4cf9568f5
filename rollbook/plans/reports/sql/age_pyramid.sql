SELECT nationality, (floor(age / 5) * 5)::INT AS age_from,
       count(*) FILTER (gender = 'male') AS male,
       count(*) FILTER (gender = 'female') AS female,
       count(*) - male - female AS other,
       count(*) / sum(count(*)) OVER (PARTITION BY nationality) AS share
FROM analytics_docs
WHERE nationality IS NOT NULL AND age IS NOT NULL
GROUP BY nationality, age_from
