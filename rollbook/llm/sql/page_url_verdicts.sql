WITH parsed AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           '.' || host AS dotted
    FROM pages
),
matched AS (
    SELECT *,
           CASE
               WHEN dotted LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
               WHEN dotted LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
               WHEN dotted LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
               WHEN dotted LIKE '%.net' AND path LIKE '/%' THEN 'net/'
           END AS rule,
           CASE
               WHEN rule IS NOT NULL THEN NULL
               WHEN path LIKE '%/checkout/%' THEN '**/checkout/'
               WHEN path LIKE '%/login.php%' THEN '**/login.php'
               WHEN path LIKE '%/wp-admin/%' THEN '**/wp-admin/'
               WHEN dotted LIKE '%.adserver%.%' THEN 'adserver*.*'
               WHEN dotted LIKE '%.tracking.%' THEN 'tracking.*'
               WHEN dotted LIKE '%.ads-%.%' THEN 'ads-*.*'
               WHEN dotted LIKE '%.ads.%' THEN 'ads.*'
           END AS fallback
    FROM parsed
)
SELECT page_id, host, path, rule,
       CASE
           WHEN rule IN ('net/', 'example.com/de/') OR fallback IS NOT NULL THEN 'block' ELSE 'allow'
       END AS verdict,
       fallback
FROM matched
