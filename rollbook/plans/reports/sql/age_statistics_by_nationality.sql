SELECT nationality, gender, count(*) AS documents, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age, stddev_samp(age) AS stddev_age, quantile_cont(age, 0.25) AS p25,
       quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75
FROM analytics_docs
WHERE nationality IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
GROUP BY ALL
