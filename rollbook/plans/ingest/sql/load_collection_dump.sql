WITH lines AS (
    SELECT line_id, CASE WHEN json_valid(doc_json) THEN doc_json END AS line FROM collection_dump
),
usable AS (
    SELECT *, line ->> '$._id."$oid"' AS object_id,
           CASE
               WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(line ->> '$.age', '[0-9]+')
               THEN try_cast(line ->> '$.age' AS DOUBLE)
           END AS number
    FROM lines
    WHERE json_type(line, '$._id."$oid"') = 'VARCHAR'
)
SELECT object_id, line_id, CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS age,
       line ->> '$.gender' AS gender, line ->> '$.email_domaine' AS email_domaine,
       line ->> '$.inscription' AS inscription, line ->> '$.nationality' AS nationality
FROM usable
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY line_id DESC) = 1
