SELECT age, gender, email_domaine, inscription, nationality FROM accepted
