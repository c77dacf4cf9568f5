WITH checked AS (
    SELECT *, regexp_full_match(id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS is_valid,
           if(is_valid, lower(id), id) AS canonical
    FROM accepted
)
SELECT canonical AS id, if(is_valid, 'stored', 'refused') AS status,
       count(*) OVER (PARTITION BY canonical) AS messages, username, age
FROM checked
QUALIFY row_number() OVER (
    PARTITION BY canonical ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
