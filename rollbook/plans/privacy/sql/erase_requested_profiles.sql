WITH people AS (
    SELECT lower(trim(profile_id, ' ')) AS person,
           count(DISTINCT request_id) AS requests, min(requested_at) AS first_requested_at
    FROM privacy_requests
    WHERE lower(kind) = 'erase' AND profile_id IS NOT NULL
    GROUP BY person
),
mentions AS (
    SELECT named
    FROM (SELECT DISTINCT msg_partition, msg_offset, lower(trim(id, ' ')) AS named FROM profiles)
    JOIN profile_messages USING (msg_partition, msg_offset)
)
SELECT person AS profile_id, requests, first_requested_at,
       (SELECT count(*) FROM stored_profiles WHERE lower(trim(id, ' ')) = person)
           AS profiles_removed,
       (SELECT count(*) FROM mentions WHERE named = person) AS messages_removed
FROM people
