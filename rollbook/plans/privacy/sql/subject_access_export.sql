WITH archived AS (
    SELECT id, count(DISTINCT (msg_partition, msg_offset)) AS messages,
           min(msg_time) AS first_seen, max(msg_time) AS last_seen,
           list_sort(list_distinct(list(profile ->> '$.email'))) AS emails
    FROM profiles
    GROUP BY id
)
SELECT DISTINCT request_id, profile_id, stored_profiles.id IS NOT NULL AS stored,
       fullname, username, birthday, coalesce(messages, 0) AS messages, first_seen, last_seen,
       coalesce(emails, []) AS emails
FROM privacy_requests
LEFT JOIN stored_profiles ON stored_profiles.id = profile_id
LEFT JOIN archived ON archived.id = profile_id
WHERE lower(kind) = 'access'
