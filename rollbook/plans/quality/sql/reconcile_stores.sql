WITH both_stores AS (
    SELECT nationality, gender, inscription, true AS is_profile FROM stored_profiles
    UNION ALL
    SELECT nationality, gender, inscription, false FROM analytics_docs
),
matched AS (
    SELECT *, EXISTS (
        SELECT 1 FROM both_stores AS other
        WHERE other.is_profile <> own.is_profile AND other.inscription = own.inscription
            AND other.nationality IS NOT DISTINCT FROM own.nationality
            AND other.gender IS NOT DISTINCT FROM own.gender
    ) AS has_match
    FROM both_stores AS own
)
SELECT nationality, gender,
       count(*) FILTER (is_profile) AS profiles, count(*) FILTER (NOT is_profile) AS documents,
       count(*) FILTER (is_profile AND NOT has_match) AS profiles_unmatched,
       count(*) FILTER (NOT is_profile AND NOT has_match) AS documents_unmatched,
       documents / nullif(profiles, 0) AS documents_per_profile
FROM matched
GROUP BY nationality, gender
