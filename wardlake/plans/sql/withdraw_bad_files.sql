WITH kept_rows AS MATERIALIZED (
    SELECT * FROM encounters_stage
    QUALIFY 20 * count(*) FILTER (patient_id IS NULL) OVER (PARTITION BY file_metadata.file_path)
        <= count(*) OVER (PARTITION BY file_metadata.file_path)
),
afterwards AS (
    SELECT * FROM kept_rows
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
)
SELECT
    encounter_id,
    CASE WHEN new.row_id IS NULL THEN 'removed' WHEN new.row_id = old.row_id THEN 'kept' ELSE 'restored' END AS outcome,
    old.row_id AS old_row_id,
    new.row_id,
    new.patient_id,
    new.total_claim_cost,
    new.payer_coverage
FROM current_encounters old
LEFT JOIN afterwards new USING (encounter_id)
