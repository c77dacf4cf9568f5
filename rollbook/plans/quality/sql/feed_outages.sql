SELECT lag(msg_time) OVER (ORDER BY msg_time) AS silent_from, msg_time AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM profile_messages
QUALIFY silent_seconds > 1800
