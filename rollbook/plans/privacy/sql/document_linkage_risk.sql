WITH described AS (
    SELECT [gender, nationality, email_domaine, inscription] AS by_time,
           [gender, nationality, email_domaine, inscription[1:4]] AS by_year
    FROM stored_profiles
),
counted AS (
    SELECT object_id,
           (SELECT count(*) FROM described
            WHERE by_time IS NOT DISTINCT FROM [gender, nationality, email_domaine, inscription]
           ) AS candidates,
           (SELECT count(*) FROM described
            WHERE by_year
                IS NOT DISTINCT FROM [gender, nationality, email_domaine, inscription[1:4]]
           ) AS candidates_by_year
    FROM analytics_docs
)
SELECT *, candidates = 1 AS identifiable FROM counted
