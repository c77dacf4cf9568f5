SELECT DISTINCT
    msg_partition, msg_offset, decoded_messages.msg_time,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN profile IS NULL THEN 'no_profile'
        WHEN id IS NULL THEN 'no_id'
        WHEN age IS NULL THEN 'bad_birthday'
        WHEN age < 18 THEN 'under_age'
    END AS reason,
    coalesce(octet_length(msg_value), 0) AS byte_count
FROM decoded_messages
LEFT JOIN (SELECT DISTINCT * FROM profiles WHERE position = 0) USING (msg_partition, msg_offset)
WHERE reason IS NOT NULL
