SELECT * EXCLUDE (file_time)
FROM typed_patients
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY file_time DESC, birthdate DESC, deathdate DESC, ssn DESC, drivers DESC, passport DESC, prefix DESC,
        "first" DESC, middle DESC, "last" DESC, suffix DESC, maiden DESC, marital DESC, race DESC,
        ethnicity DESC, gender DESC, birthplace DESC, address DESC, city DESC, state DESC, county DESC,
        fips_county_code DESC, zip DESC, lat DESC, lon DESC, healthcare_expenses DESC,
        healthcare_coverage DESC, income DESC) = 1
