WITH statements AS (
    SELECT *, (profile ->> '$.consent.newsletter') = 'true' AS agrees
    FROM profiles
    WHERE (profile ->> '$.consent.newsletter') IN ('true', 'false')
),
last_words AS (
    SELECT id, agrees, bool_or(agrees) OVER (PARTITION BY id) AS ever_agreed,
           profile ->> '$.consent.terms' AS terms, msg_time AS stated_at
    FROM statements
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, position DESC
    ) = 1
)
SELECT id,
       CASE
           WHEN agrees IS NULL THEN 'unknown'
           WHEN agrees THEN 'given'
           WHEN ever_agreed THEN 'withdrawn'
           ELSE 'refused'
       END AS status,
       terms, stated_at,
       lower(trim(id, ' ')) IN (
           SELECT lower(trim(profile_id, ' ')) FROM privacy_requests
           WHERE lower(kind) = 'erase' AND profile_id IS NOT NULL
       ) AS erasure_requested,
       coalesce(agrees, false) AND lower(trim(id, ' ')) NOT IN (
           SELECT lower(trim(profile_id, ' ')) FROM privacy_requests
           WHERE lower(kind) = 'erase' AND profile_id IS NOT NULL
       ) AS may_send
FROM (SELECT DISTINCT id FROM accepted) LEFT JOIN last_words USING (id)
