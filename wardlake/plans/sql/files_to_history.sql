WITH sound_lines AS (
    SELECT * FROM headed_lines
    WHERE entity = 'medications'
        AND array_to_string(names, ',') = 'START,STOP,PATIENT,PAYER,ENCOUNTER,CODE,DESCRIPTION,BASE_COST,'
            || 'PAYER_COVERAGE,DISPENSES,TOTALCOST,REASONCODE,REASONDESCRIPTION'
    QUALIFY NOT bool_or(is_data AND len(fields) <> 13) OVER (PARTITION BY run_name)
),
typed AS MATERIALIZED (
    SELECT
        TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS medication_start_date,
        TRY_CAST(regexp_extract(fields[2], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS medication_stop_date,
        nullif(fields[3], '') AS patient_id,
        nullif(fields[4], '') AS payer_id,
        nullif(fields[5], '') AS encounter_id,
        nullif(fields[6], '') AS medication_code,
        nullif(fields[7], '') AS medication_code_description,
        TRY_CAST(fields[8] AS DECIMAL(18,2)) AS base_cost,
        TRY_CAST(fields[9] AS DECIMAL(18,2)) AS payer_coverage,
        TRY_CAST(regexp_extract(fields[10], '^-?\d+$') AS BIGINT) AS dispenses,
        TRY_CAST(fields[11] AS DECIMAL(18,2)) AS total_cost,
        nullif(fields[12], '') AS reason_code,
        nullif(fields[13], '') AS reason_description,
        file_time AS valid_from
    FROM sound_lines
    WHERE is_data
),
states AS MATERIALIZED (
    SELECT
        *,
        [medication_start_date::VARCHAR, patient_id, payer_id, encounter_id, medication_code] AS key,
        struct_pack(*COLUMNS(* EXCLUDE (valid_from))) AS content
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY key, valid_from
        ORDER BY medication_stop_date DESC, medication_code_description DESC, base_cost DESC, payer_coverage DESC,
            dispenses DESC, total_cost DESC, reason_code DESC, reason_description DESC) = 1
),
openings AS (
    SELECT * FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY key ORDER BY valid_from)
)
SELECT * EXCLUDE (key, content), lead(valid_from) OVER (PARTITION BY key ORDER BY valid_from) AS valid_to
FROM openings
