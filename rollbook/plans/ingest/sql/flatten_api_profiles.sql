WITH fetched AS (
    SELECT response_id, profile, profile.location AS place,
           try_cast(regexp_extract(profile.dob.date, '^\d{4}-\d{2}-\d{2}') AS DATE) AS born
    FROM (SELECT response_id, body.results[1] AS profile FROM api_responses)
)
SELECT
    response_id,
    profile.login.uuid AS id,
    profile.gender AS gender,
    profile.name.first || ' ' || profile.name.last AS fullname,
    profile.login.username AS username,
    string_split(profile.email, '@')[2] AS email_domaine,
    profile.phone AS phone,
    place.street.number || ', ' || place.street.name || ', ' || place.city || ', ' || place.state
        || ', ' || place.country || ', ' || place.postcode AS fulladdress,
    profile.nat AS nationality,
    profile.dob.date AS birthday,
    round((DATE '2024-01-31' - born) / 365)::INT AS age,
    profile.registered.date AS inscription
FROM fetched
