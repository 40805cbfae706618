SELECT 'patients' AS entity, row_id, ingest_time, file_metadata.file_path,
    [{name: 'patient_id_null', action: 'drop', ok: patient_id IS NOT NULL}] AS checks
FROM patients_stage
UNION ALL
SELECT 'encounters', row_id, ingest_time, file_metadata.file_path, [
    {name: 'total_claim_cost_zero', action: 'warn', ok: coalesce(total_claim_cost <> 0, false)},
    {name: 'encounter_patient_id_null', action: 'drop', ok: patient_id IS NOT NULL},
    {name: 'encounter_id_null', action: 'drop', ok: encounter_id IS NOT NULL}]
FROM encounters_stage
UNION ALL
SELECT 'conditions', row_id, ingest_time, file_metadata.file_path, [
    {name: 'condition_patient_id_null', action: 'drop', ok: patient_id IS NOT NULL},
    {name: 'condition_encounter_id_null', action: 'drop', ok: encounter_id IS NOT NULL}]
FROM conditions_stage
UNION ALL
SELECT 'medications', row_id, ingest_time, file_metadata.file_path,
    [{name: 'medication_total_cost_negative', action: 'warn', ok: coalesce(total_cost >= 0, false)}]
FROM medications_stage
UNION ALL
SELECT 'claims_transactions', row_id, ingest_time, file_metadata.file_path, [
    {name: 'claims_transactions_payments_negative', action: 'warn', ok: coalesce(payments >= 0, true)},
    {name: 'claims_transactions_id_null', action: 'drop', ok: claims_transaction_id IS NOT NULL}]
FROM claims_transactions_stage
