SELECT email_domaine, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM accepted
WHERE email_domaine IS NOT NULL
GROUP BY email_domaine
