SELECT refresh_mode, encounter_id, row_id, patient_id, total_claim_cost, payer_coverage
FROM (SELECT *, unnest(['standard', 'full']) AS refresh_mode FROM encounters_stage)
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
    AND (refresh_mode = 'standard' OR ingest_time >= TIMESTAMPTZ '2024-09-01 00:00:00+00')
QUALIFY row_number() OVER (
    PARTITION BY refresh_mode, encounter_id
    ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
