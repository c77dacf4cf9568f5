WITH RECURSIVE contacts AS (
    SELECT id, lower(trim(profile ->> '$.email', ' ')) AS contact
    FROM accepted
    WHERE contains(contact, '@')
    UNION
    SELECT id, regexp_replace(profile ->> '$.phone', '[^0-9]', '', 'g') AS contact
    FROM accepted
    WHERE trim(contact, '0') <> ''
),
links AS (
    SELECT DISTINCT own.id, other.id AS neighbour
    FROM contacts AS own JOIN contacts AS other USING (contact)
),
reached AS (
    SELECT DISTINCT id, id AS origin FROM accepted
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
)
SELECT id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY id
