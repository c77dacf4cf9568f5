SELECT supplied::BIGINT - age AS difference, count(*) AS messages, count(DISTINCT id) AS people,
       count(*) FILTER ((supplied >= 18) <> (age >= 18)) AS gate_flips
FROM (
    SELECT *, try_cast(regexp_extract(profile -> '$.dob.age', '^-?\d+$') AS INT) AS supplied
    FROM profiles
)
WHERE position = 0 AND difference IS NOT NULL
GROUP BY difference
