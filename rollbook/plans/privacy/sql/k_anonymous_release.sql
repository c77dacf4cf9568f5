WITH waiting_0 AS (
    SELECT *, (floor(age / 10) * 10)::INT AS age_band, inscription[1:4] AS joined_year
    FROM analytics_docs
),
waiting_1 AS (
    SELECT * REPLACE (NULL::VARCHAR AS email_domaine) FROM waiting_0
    QUALIFY count(DISTINCT inscription) OVER (
        PARTITION BY gender, age_band, nationality, joined_year, email_domaine
    ) < 5
),
waiting_2 AS (
    SELECT * REPLACE (NULL::VARCHAR AS joined_year) FROM waiting_1
    QUALIFY count(DISTINCT inscription) OVER (
        PARTITION BY gender, age_band, nationality, joined_year
    ) < 5
),
waiting_3 AS (
    SELECT * REPLACE (NULL::VARCHAR AS nationality) FROM waiting_2
    QUALIFY count(DISTINCT inscription) OVER (
        PARTITION BY gender, age_band, nationality
    ) < 5
),
waiting_4 AS (
    SELECT * REPLACE (NULL::INT AS age_band) FROM waiting_3
    QUALIFY count(DISTINCT inscription) OVER (
        PARTITION BY gender, age_band
    ) < 5
)
SELECT level, gender, age_band, nationality, joined_year, email_domaine,
       count(*) AS documents, count(DISTINCT inscription) AS people
FROM (
    SELECT 0 AS level, * FROM waiting_0
    UNION ALL SELECT 1 AS level, * FROM waiting_1
    UNION ALL SELECT 2 AS level, * FROM waiting_2
    UNION ALL SELECT 3 AS level, * FROM waiting_3
    UNION ALL SELECT 4 AS level, * FROM waiting_4
)
GROUP BY ALL
HAVING people >= 5
