SELECT
    file_time,
    nullif(fields[1], '') AS patient_id,
    TRY_CAST(regexp_extract(fields[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS birthdate,
    TRY_CAST(regexp_extract(fields[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS deathdate,
    nullif(fields[4], '') AS ssn,
    nullif(fields[5], '') AS drivers,
    nullif(fields[6], '') AS passport,
    nullif(fields[7], '') AS prefix,
    nullif(fields[8], '') AS "first",
    nullif(fields[9], '') AS middle,
    nullif(fields[10], '') AS "last",
    nullif(fields[11], '') AS suffix,
    nullif(fields[12], '') AS maiden,
    nullif(fields[13], '') AS marital,
    nullif(fields[14], '') AS race,
    nullif(fields[15], '') AS ethnicity,
    nullif(fields[16], '') AS gender,
    nullif(fields[17], '') AS birthplace,
    nullif(fields[18], '') AS address,
    nullif(fields[19], '') AS city,
    nullif(fields[20], '') AS state,
    nullif(fields[21], '') AS county,
    nullif(fields[22], '') AS fips_county_code,
    nullif(fields[23], '') AS zip,
    TRY_CAST(fields[24] AS DOUBLE) AS lat,
    TRY_CAST(fields[25] AS DOUBLE) AS lon,
    TRY_CAST(fields[26] AS DECIMAL(18,2)) AS healthcare_expenses,
    TRY_CAST(fields[27] AS DECIMAL(18,2)) AS healthcare_coverage,
    TRY_CAST(fields[28] AS DECIMAL(18,2)) AS income
FROM positional_lines
WHERE entity = 'patients'
