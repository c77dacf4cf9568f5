SELECT id, if(id IN (SELECT id FROM stored_profiles), 'updated', 'inserted') AS action,
       gender, fullname, username, email_domaine, nationality, birthday, age, inscription
FROM newest
UNION ALL
SELECT id, 'kept',
       gender, fullname, username, email_domaine, nationality, birthday, age, inscription
FROM stored_profiles ANTI JOIN newest USING (id)
