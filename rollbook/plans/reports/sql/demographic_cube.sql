SELECT grouping(nationality, gender, age_band)::INT AS level, nationality, gender, age_band,
       count(*) AS documents, trunc(avg(age))::INT AS average_age,
       count(DISTINCT email_domaine) AS domains
FROM (SELECT *, (floor(age / 10) * 10)::INT AS age_band FROM analytics_docs)
GROUP BY CUBE (nationality, gender, age_band)
HAVING count(*) > 0
