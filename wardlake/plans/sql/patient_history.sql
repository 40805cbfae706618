WITH dated AS MATERIALIZED (
    SELECT
        row_id,
        patient_id,
        struct_pack(*COLUMNS(* EXCLUDE (row_id, file_metadata, ingest_time))) AS content,
        file_metadata.file_modification_time AS valid_from
    FROM patients_stage
),
states AS (
    SELECT * FROM dated
    WHERE patient_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, valid_from ORDER BY row_id DESC) = 1
),
openings AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY patient_id ORDER BY valid_from)
)
SELECT content.*, valid_from, lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from) AS valid_to
FROM openings
