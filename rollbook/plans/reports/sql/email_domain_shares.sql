SELECT email_domaine, count(*) AS count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, email_domaine) AS position
FROM analytics_docs
WHERE email_domaine IS NOT NULL
GROUP BY email_domaine
