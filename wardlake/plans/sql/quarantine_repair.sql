WITH candidates AS (
    SELECT encounter_id, count(DISTINCT patient_id) AS candidate_count, min(patient_id) AS candidate
    FROM (
        SELECT encounter_id, patient_id FROM encounters_stage
        UNION ALL SELECT encounter_id, patient_id FROM conditions_stage
        UNION ALL SELECT encounter_id, patient_id FROM medications_stage
        UNION ALL SELECT appointment_id, patient_id FROM claims_transactions_stage)
    GROUP BY 1
)
SELECT
    row_id,
    encounter_id,
    candidate_count,
    CASE candidate_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS status,
    if(candidate_count = 1, candidate, NULL) AS patient_id,
    candidate_count = 1 AND row_number() OVER (
        PARTITION BY encounter_id
        ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1 AS becomes_current
FROM encounters_stage staged
JOIN candidates USING (encounter_id)
QUALIFY staged.patient_id IS NULL
