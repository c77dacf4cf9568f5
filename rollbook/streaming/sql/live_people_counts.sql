SELECT nationality, gender, count(*) AS people, trunc(avg(age))::INT AS average_age
FROM newest
WHERE nationality IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
