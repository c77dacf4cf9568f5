SELECT id, birth_date, age AS rounded_age,
       (2024 - year(birth_date) - (strftime(birth_date, '%m-%d') > '01-31')::INT)::INT
           AS calendar_age,
       (birth_date + INTERVAL 18 YEAR)::DATE + (strftime(birth_date, '%m-%d') = '02-29')::INT
           AS adult_on,
       calendar_age >= 18 AS is_adult
FROM newest
