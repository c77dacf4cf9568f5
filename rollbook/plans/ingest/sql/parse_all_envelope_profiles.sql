SELECT DISTINCT
    msg_partition, msg_offset, position,
    profile ->> '$.gender' AS gender,
    profile ->> '$.name.title' AS title,
    profile ->> '$.name.first' AS first_name,
    profile ->> '$.name.last' AS last_name,
    try_cast(regexp_extract(profile -> '$.location.street.number', '^-?\d+$') AS INT)
        AS street_number,
    profile ->> '$.location.street.name' AS street_name,
    profile ->> '$.location.city' AS city,
    profile ->> '$.location.state' AS state,
    profile ->> '$.location.country' AS country,
    profile ->> '$.location.postcode' AS postcode,
    profile ->> '$.email' AS email,
    profile ->> '$.login.uuid' AS uuid,
    profile ->> '$.login.username' AS username,
    profile ->> '$.dob.date' AS dob_date,
    try_cast(regexp_extract(profile -> '$.dob.age', '^-?\d+$') AS INT) AS dob_age,
    profile ->> '$.registered.date' AS registered_date,
    try_cast(regexp_extract(profile -> '$.registered.age', '^-?\d+$') AS INT) AS registered_age,
    profile ->> '$.phone' AS phone,
    profile ->> '$.cell' AS cell,
    profile ->> '$.nat' AS nat
FROM profiles
