WITH judged AS (
    SELECT CAST(make_timestamp(epoch_us(decoded_messages.msg_time)) AS DATE) AS day,
           msg_value, profile, id,
           CASE WHEN id IS NOT NULL THEN age END AS age,
           CASE WHEN age >= 18 THEN id END AS person
    FROM decoded_messages
    LEFT JOIN (SELECT DISTINCT * FROM profiles WHERE position = 0) USING (msg_partition, msg_offset)
)
SELECT day AS msg_date, count(*) AS messages,
       count(*) FILTER (octet_length(msg_value) > 0) AS non_empty,
       count(profile) AS with_profile, count(id) AS with_id, count(age) AS with_birthday,
       count(person) AS accepted, count(DISTINCT person) AS people,
       count(DISTINCT person) FILTER (day = first_day) AS new_people
FROM (SELECT *, min(day) OVER (PARTITION BY person) AS first_day FROM judged)
GROUP BY day
