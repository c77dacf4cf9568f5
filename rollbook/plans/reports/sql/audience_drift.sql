WITH sides AS (
    SELECT nationality, gender, age, false AS is_new FROM analytics_docs
    UNION ALL
    SELECT nationality, gender, age, true FROM accepted
),
categories AS (
    SELECT is_new, unnest(['nationality', 'gender', 'age_band']) AS dimension,
           unnest([nationality, gender, (floor(age / 10) * 10)::BIGINT::VARCHAR]) AS category
    FROM sides
),
counts AS (
    SELECT dimension, category,
           count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM categories
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *, old_count / nullif(sum(old_count) OVER (PARTITION BY dimension), 0) AS old_share,
       new_count / nullif(sum(new_count) OVER (PARTITION BY dimension), 0) AS new_share,
       new_share / nullif(old_share, 0) AS lift
FROM counts
