WITH winners AS (
    SELECT 'patients' AS entity, row_id FROM current_patients
    UNION ALL SELECT 'encounters', row_id FROM current_encounters
    UNION ALL SELECT 'conditions', row_id FROM current_conditions
    UNION ALL SELECT 'medications', row_id FROM current_medications
    UNION ALL SELECT 'claims_transactions', row_id FROM current_claims_transactions
)
SELECT
    entity,
    file_path,
    count(*) AS staged_rows,
    count(*) FILTER (dropped) AS quarantined_rows,
    count(*) FILTER (NOT dropped AND winners.row_id IS NULL) AS superseded_rows,
    count(winners.row_id) AS current_rows
FROM checked_rows
LEFT JOIN winners USING (entity, row_id)
GROUP BY 1, 2
