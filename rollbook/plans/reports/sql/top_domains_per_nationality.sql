WITH ranked AS (
    SELECT nationality, lower(trim(email_domaine, ' ')) AS domain, count(*) AS documents,
           row_number() OVER (PARTITION BY nationality ORDER BY count(*) DESC, domain) AS place
    FROM analytics_docs
    WHERE nationality IS NOT NULL AND domain <> ''
    GROUP BY nationality, domain
)
SELECT nationality, least(place, 6)::INT AS position, if(place <= 5, domain, NULL) AS email_domaine,
       sum(documents)::BIGINT AS count,
       sum(documents) / sum(sum(documents)) OVER (PARTITION BY nationality) AS share
FROM ranked
GROUP BY 1, 2, 3
