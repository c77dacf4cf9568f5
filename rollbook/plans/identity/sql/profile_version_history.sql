WITH states AS (
    SELECT DISTINCT id, msg_time, msg_partition, msg_offset, gender, username, nationality,
           email_domaine, [gender, username, nationality, email_domaine] AS state
    FROM accepted
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset
    ) AS is_change
    FROM states
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (
        PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset
    )::INT AS version
    FROM changes
)
SELECT id, version, gender, username, nationality, email_domaine, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS messages
FROM numbered
GROUP BY id, version, gender, username, nationality, email_domaine
