WITH owners AS (
    SELECT [gender, nationality, inscription] AS description,
           lower(trim(id, ' ')) IN (
               SELECT lower(trim(profile_id, ' ')) FROM privacy_requests
               WHERE lower(kind) = 'erase' AND profile_id IS NOT NULL
           ) AS has_asked
    FROM stored_profiles
    WHERE inscription IS NOT NULL
),
judged AS (
    SELECT object_id, nationality, bool_and(has_asked) AS all_asked, bool_or(has_asked) AS any_asked
    FROM analytics_docs
    LEFT JOIN owners
        ON description IS NOT DISTINCT FROM [gender, nationality, inscription]
    GROUP BY ALL
)
SELECT nationality, count(*) AS documents, count(*) FILTER (all_asked) AS removed,
       count(*) FILTER (any_asked AND NOT all_asked) AS ambiguous
FROM judged
GROUP BY nationality
