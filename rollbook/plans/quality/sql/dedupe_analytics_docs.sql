SELECT object_id, age, gender, email_domaine, inscription, nationality,
       count(*) OVER person AS documents
FROM analytics_docs
WINDOW person AS (
    PARTITION BY inscription, gender, nationality, if(inscription IS NULL, object_id, NULL)
)
QUALIFY object_id = max(object_id) OVER person
