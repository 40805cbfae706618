WITH hits (entity, file_path, column_name, fault, hit) AS (
    SELECT 'encounters', file_metadata.file_path, 'patient_id', 'null', patient_id IS NULL FROM encounters_stage
    UNION ALL
    SELECT 'conditions', file_metadata.file_path, 'patient_id', 'null', patient_id IS NULL FROM conditions_stage
    UNION ALL
    SELECT 'conditions', file_metadata.file_path, 'encounter_id', 'null', encounter_id IS NULL FROM conditions_stage
    UNION ALL
    SELECT 'encounters', file_metadata.file_path, 'payer_coverage', 'negative', nullif(payer_coverage, 0) < 0
    FROM encounters_stage
    UNION ALL
    SELECT 'medications', file_metadata.file_path, 'total_cost', 'negative', nullif(total_cost, 0) < 0
    FROM medications_stage
    UNION ALL
    SELECT 'claims_transactions', file_metadata.file_path, 'payments', 'negative', nullif(payments, 0) < 0
    FROM claims_transactions_stage
)
SELECT
    * EXCLUDE (hit),
    count(hit) AS cells,
    count(*) FILTER (hit) AS faulty,
    faulty / nullif(cells, 0) AS fault_rate,
    faulty > cells / 20 + 3 * sqrt(cells / 20) AS excessive
FROM hits
GROUP BY 1, 2, 3, 4
