WITH states AS (
    SELECT * EXCLUDE (row_id, file_metadata, ingest_time)
    FROM (SELECT unnest([false, true]) AS is_new, * FROM encounters_stage)
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL AND if(
        is_new, ingest_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00', ingest_time < TIMESTAMPTZ '2024-10-01 00:00:00+00')
    QUALIFY row_number() OVER (
        PARTITION BY is_new, encounter_id
        ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
)
SELECT
    CASE
        WHEN count(*) OVER (PARTITION BY encounter_id) = 2 THEN if(is_new, 'update_postimage', 'update_preimage')
        ELSE if(is_new, 'insert', 'delete')
    END AS change_type,
    * EXCLUDE (is_new)
FROM (SELECT * FROM states EXCEPT SELECT * REPLACE (NOT is_new AS is_new) FROM states)
