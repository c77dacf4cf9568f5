-- The topic as the job definitions see it, with ages as of the date in SAMPLE_SETTINGS.
WITH decoded_messages AS (
    SELECT *, try(decode(msg_value)) AS text, CASE WHEN json_valid(text) THEN text END AS document
    FROM profile_messages
),
elements AS (
    SELECT
        msg_partition, msg_offset, msg_time,
        CAST(unnest(range(len(json_extract(document, '$.results[*]')))) AS INT) AS position,
        unnest(json_extract(document, '$.results[*]')) AS profile
    FROM decoded_messages
),
-- Every object in the results of every row.
profiles AS (
    SELECT
        *,
        CAST(make_timestamp(epoch_us(msg_time)) AS DATE) AS msg_date,
        profile ->> '$.login.uuid' AS id,
        profile ->> '$.gender' AS gender,
        (profile ->> '$.name.first') || ' ' || (profile ->> '$.name.last') AS fullname,
        profile ->> '$.login.username' AS username,
        string_split(profile ->> '$.email', '@')[2] AS email_domaine,
        profile ->> '$.nat' AS nationality,
        profile ->> '$.dob.date' AS birthday,
        try_cast(regexp_extract(birthday, '^\d{4}-\d{2}-\d{2}') AS DATE) AS birth_date,
        CAST(round((DATE '2024-01-31' - birth_date) / 365) AS INT) AS age,
        profile ->> '$.registered.date' AS inscription
    FROM elements
    WHERE json_type(profile) = 'OBJECT'
),
accepted AS (
    SELECT * FROM profiles WHERE position = 0 AND id IS NOT NULL AND age >= 18
),
newest AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
