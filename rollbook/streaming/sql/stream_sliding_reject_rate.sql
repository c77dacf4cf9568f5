WITH judged AS (
    SELECT msg_time, (msg_partition, msg_offset) NOT IN (
        SELECT (msg_partition, msg_offset) FROM accepted
    ) AS is_rejected, unnest([0, 15, 30, 45]) AS minutes_back
    FROM profile_messages
)
SELECT time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(minutes_back) AS window_start,
       count(*) AS messages,
       count(*) FILTER (is_rejected) AS rejected,
       rejected / messages AS reject_rate
FROM judged
GROUP BY window_start
