SELECT id, position, gender, username, email_domaine, nationality, age
FROM profiles
WHERE id IS NOT NULL AND age >= 18
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, position DESC
) = 1
