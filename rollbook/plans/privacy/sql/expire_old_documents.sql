WITH dated AS (
    SELECT try_cast('0x' || regexp_extract(object_id, '^[0-9a-fA-F]{8}') AS BIGINT) AS seconds,
           coalesce(seconds < epoch(DATE '2022-01-31'), false) AS is_expired
    FROM analytics_docs
)
SELECT date_trunc('month', make_timestamp(seconds * 1000000))::DATE AS insert_month,
       count(*) FILTER (is_expired) AS expired, count(*) FILTER (NOT is_expired) AS kept,
       to_timestamp(min(seconds) FILTER (NOT is_expired)) AS oldest_kept
FROM dated
GROUP BY insert_month
