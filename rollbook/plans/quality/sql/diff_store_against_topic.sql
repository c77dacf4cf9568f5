WITH compared AS (
    SELECT sent.id, stored.id IS NOT NULL AS is_stored, concat_ws(',',
        if(sent.birthday IS DISTINCT FROM stored.birthday, 'birthday', NULL),
        if(sent.email_domaine IS DISTINCT FROM stored.email_domaine, 'email_domaine', NULL),
        if(sent.fullname IS DISTINCT FROM stored.fullname, 'fullname', NULL),
        if(sent.gender IS DISTINCT FROM stored.gender, 'gender', NULL),
        if(sent.inscription IS DISTINCT FROM stored.inscription, 'inscription', NULL),
        if(sent.nationality IS DISTINCT FROM stored.nationality, 'nationality', NULL),
        if(sent.username IS DISTINCT FROM stored.username, 'username', NULL)
    ) AS changed
    FROM newest AS sent LEFT JOIN stored_profiles AS stored ON stored.id = sent.id
)
SELECT id,
       CASE WHEN NOT is_stored THEN 'missing' WHEN changed = '' THEN 'current' ELSE 'stale' END
           AS status,
       if(status = 'stale', changed, NULL) AS changed_columns
FROM compared
