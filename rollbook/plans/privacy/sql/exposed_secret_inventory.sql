WITH carried AS (
    SELECT msg_partition, msg_offset, msg_time,
           list_filter([
               {'account': id, 'known_by': 'id'},
               {'account': profile ->> '$.email', 'known_by': 'email'},
               {'account': username, 'known_by': 'username'},
               {'account': profile ->> '$.username', 'known_by': 'username'}
           ], lambda name: trim(name.account, ' ') <> '')[1] AS owner,
           coalesce(profile ->> '$.login.password', profile ->> '$.password') IS NOT NULL AS secret,
           coalesce(
               profile ->> '$.login.md5', profile ->> '$.login.sha1', profile ->> '$.login.sha256'
           ) IS NOT NULL AS digest,
           (profile ->> '$.id.value') IS NOT NULL AS number,
           coalesce(
               profile ->> '$.location.coordinates.latitude',
               profile ->> '$.location.coordinates.longitude'
           ) IS NOT NULL AS place
    FROM profiles
)
SELECT owner.account, owner.known_by, bool_or(secret) AS password, bool_or(digest) AS password_digest,
       bool_or(number) AS national_id, bool_or(place) AS coordinates,
       count(DISTINCT (msg_partition, msg_offset)) AS messages,
       min(msg_time) AS first_exposed, max(msg_time) AS last_exposed
FROM carried
WHERE secret OR digest OR number OR place
GROUP BY owner
