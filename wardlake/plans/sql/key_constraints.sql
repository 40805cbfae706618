WITH keyed AS (
    SELECT 'patients' AS entity, [patient_id] AS key FROM patients_stage
    UNION ALL
    SELECT 'encounters', [encounter_id] FROM encounters_stage
    UNION ALL
    SELECT 'conditions', [condition_start_date::VARCHAR, patient_id, encounter_id, system, condition_code]
    FROM conditions_stage
    UNION ALL
    SELECT 'medications', [medication_start_date::VARCHAR, patient_id, payer_id, encounter_id, medication_code]
    FROM medications_stage
    UNION ALL
    SELECT 'claims_transactions', [claims_transaction_id] FROM claims_transactions_stage
)
SELECT
    entity,
    'primary_key' AS constraint_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    sum(if(repeated, copies, 0))::BIGINT AS violating_rows,
    count(*) FILTER (repeated) AS repeated_keys
FROM (SELECT entity, count(*) AS copies, copies > 1 AND list_count(key) > 0 AS repeated FROM keyed GROUP BY entity, key)
RIGHT JOIN source_specs USING (entity)
GROUP BY entity
UNION ALL
SELECT 'patients', 'not_null:patient_id', count(*), count(*) - count(patient_id), NULL FROM patients_stage
UNION ALL
SELECT 'encounters', 'not_null:encounter_id', count(*), count(*) - count(encounter_id), NULL FROM encounters_stage
UNION ALL
SELECT 'encounters', 'not_null:encounter_start_date', count(*), count(*) - count(encounter_start_date), NULL
FROM encounters_stage
UNION ALL
SELECT 'claims_transactions', 'not_null:claims_transaction_id', count(*), count(*) - count(claims_transaction_id), NULL
FROM claims_transactions_stage
