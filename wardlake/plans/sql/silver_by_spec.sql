WITH checked AS (
    SELECT 'patients' AS entity, patient_id IS NULL AS dropped, false AS warned, [patient_id] AS key
    FROM typed_patients
    UNION ALL
    SELECT 'encounters', patient_id IS NULL OR encounter_id IS NULL, coalesce(total_claim_cost = 0, true),
        [encounter_id]
    FROM typed_encounters
    UNION ALL
    SELECT 'conditions', patient_id IS NULL OR encounter_id IS NULL, false,
        [condition_start_date::VARCHAR, patient_id, encounter_id, system, condition_code]
    FROM typed_conditions
    UNION ALL
    SELECT 'medications', false, coalesce(total_cost < 0, true),
        [medication_start_date::VARCHAR, patient_id, payer_id, encounter_id, medication_code]
    FROM typed_medications
    UNION ALL
    SELECT 'claims_transactions', claims_transaction_id IS NULL, coalesce(payments < 0, false), [claims_transaction_id]
    FROM typed_claims_transactions
)
SELECT
    entity,
    count(key) AS staged_rows,
    count(*) FILTER (dropped) AS quarantined_rows,
    count(*) FILTER (warned AND NOT dropped) AS warned_rows,
    count(DISTINCT key) FILTER (NOT dropped) AS silver_rows
FROM (SELECT spec_json ->> 'name' AS entity FROM table_specs WHERE starts_with(spec_path, 'sources/'))
LEFT JOIN checked USING (entity)
GROUP BY entity
