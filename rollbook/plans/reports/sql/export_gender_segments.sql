SELECT object_id, gender, age, email_domaine, inscription, nationality
FROM analytics_docs
WHERE gender IN ('male', 'female')
