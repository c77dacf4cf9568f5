SELECT DISTINCT request_id, msg_partition, msg_offset, lower(trim(id, ' ')) AS profile_id,
       (epoch_us(msg_time) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM accepted
JOIN privacy_requests AS requests ON lower(trim(id, ' ')) = lower(trim(requests.profile_id, ' '))
WHERE lower(kind) = 'erase' AND msg_time BETWEEN requested_at AND requested_at + INTERVAL 168 HOUR
