WITH visits AS (
    SELECT id, date_trunc('week', msg_date)::DATE AS week,
           min(week) OVER (PARTITION BY id) AS first_week
    FROM accepted
)
SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, count(DISTINCT id) AS people,
       count(DISTINCT id) / (
           SELECT count(DISTINCT id) FROM visits AS cohort
           WHERE cohort.first_week = visits.first_week
       ) AS return_rate
FROM visits
GROUP BY first_week, weeks_later
