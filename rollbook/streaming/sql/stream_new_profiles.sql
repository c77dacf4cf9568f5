SELECT id, msg_time AS first_seen, max(msg_time) OVER person AS last_seen,
       count(*) OVER person AS messages, nationality, age
FROM accepted ANTI JOIN stored_profiles USING (id)
WINDOW person AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset) = 1
