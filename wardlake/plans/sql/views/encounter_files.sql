SELECT
    run_name,
    CASE
        WHEN array_to_string(names, ',') <> 'ID,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,CODE,'
            || 'DESCRIPTION,BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION'
            THEN 'bad_header'
        WHEN bool_or(is_data AND len(fields) <> 15) THEN 'malformed'
        ELSE 'loaded'
    END AS status,
    count(*) FILTER (is_data) AS data_lines
FROM headed_lines
WHERE entity = 'encounters'
GROUP BY run_name, names
