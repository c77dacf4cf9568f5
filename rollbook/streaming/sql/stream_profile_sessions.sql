WITH gaps AS (
    SELECT id, msg_time,
           epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY id ORDER BY msg_time)
               AS gap
    FROM accepted
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY id ORDER BY msg_time) AS session
    FROM gaps
)
SELECT id, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS messages
FROM numbered
GROUP BY id, session
