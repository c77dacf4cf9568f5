SELECT label AS gender, count(id) AS messages, trunc(avg(age))::INT AS average_age
FROM (VALUES ('All'), ('Male'), ('Female')) AS lines(label)
LEFT JOIN accepted ON label = 'All' OR accepted.gender = lower(label)
GROUP BY label
