WITH claims AS (
    SELECT
        run_name,
        file_time,
        nullif(fields[1], '') AS claim_id,
        nullif(fields[2], '') AS patient_id,
        nullif(fields[3], '') AS provider_id,
        nullif(fields[4], '') AS appointment_id,
        TRY_CAST(regexp_extract(fields[5], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS service_date,
        nullif(fields[6], '') AS status
    FROM positional_lines
    WHERE entity = 'claims'
)
SELECT 'quarantine' AS destination, * EXCLUDE (file_time) FROM claims WHERE claim_id IS NULL OR patient_id IS NULL
UNION ALL
SELECT 'silver', NULL, * EXCLUDE (run_name, file_time) FROM claims
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY file_time DESC, patient_id DESC, provider_id DESC, appointment_id DESC, service_date DESC, status DESC) = 1
