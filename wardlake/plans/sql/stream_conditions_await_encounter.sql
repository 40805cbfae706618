SELECT
    row_id,
    encounter_id,
    if(first_seen IS NULL, 'waiting', 'released') AS status,
    if(first_seen IS NULL, NULL, greatest(ingest_time, first_seen)) AS released_at,
    (epoch_us(released_at) - epoch_us(ingest_time)) // 1000000 AS wait_seconds
FROM conditions_stage
LEFT JOIN (
    SELECT encounter_id, min(ingest_time) AS first_seen FROM encounters_stage WHERE patient_id IS NOT NULL GROUP BY 1
) USING (encounter_id)
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
