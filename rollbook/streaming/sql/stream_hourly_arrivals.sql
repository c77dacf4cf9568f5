SELECT time_bucket(INTERVAL 1 HOUR, msg_time) AS hour_start, nationality,
       count(*) AS messages, count(DISTINCT id) AS people
FROM accepted
GROUP BY ALL
