SELECT label AS gender, trunc(avg(age))::INT AS average_age
FROM (VALUES ('All'), ('Male'), ('Female')) AS lines(label)
LEFT JOIN analytics_docs ON label = 'All' OR analytics_docs.gender = lower(label)
GROUP BY label
