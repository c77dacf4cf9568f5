WITH lines AS (
    SELECT CASE WHEN json_valid(doc_json) THEN doc_json END AS line FROM collection_dump
),
kinds AS (
    SELECT entry.key AS field,
           CASE
               WHEN regexp_full_match(entry.value, '-?\d+') THEN 'integer'
               WHEN entry.type = 'VARCHAR' THEN 'string'
               ELSE nullif(lower(entry.type), 'null')
           END AS kind
    FROM lines, json_each(line) AS entry
    WHERE json_type(line) = 'OBJECT'
)
SELECT field, count(*) AS present, count(kind) AS filled,
       CASE
           WHEN count(kind) = 0 THEN 'null'
           WHEN count(DISTINCT kind) = 1 THEN min(kind)
           WHEN bool_and(kind IN ('integer', 'double')) THEN 'double'
           ELSE 'mixed'
       END AS inferred_type
FROM kinds
GROUP BY field
