WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER earlier - 1 AS gap,
           max(micros) OVER earlier - micros AS lateness
    FROM (
        SELECT msg_partition, msg_offset, epoch_us(msg_time) AS micros, count(*) AS copies
        FROM profile_messages
        GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, sum(copies)::BIGINT AS row_count, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       coalesce(max(gap), 0) AS largest_gap, count(*) FILTER (lateness > 0) AS late_messages,
       max(lateness) // 1000 AS max_lateness_ms
FROM steps
GROUP BY msg_partition
