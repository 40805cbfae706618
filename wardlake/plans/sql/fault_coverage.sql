WITH trials (entity, column_name, fault, exposed_rows, outcome) AS (
    SELECT 'encounters', 'patient_id', 'null', count(*), 'rejected'
    FROM encounters_stage
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL AND total_claim_cost <> 0
    UNION ALL
    SELECT 'encounters', 'payer_coverage', 'negative', count(*), 'missed'
    FROM encounters_stage
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL AND total_claim_cost <> 0 AND payer_coverage > 0
    UNION ALL
    SELECT 'conditions', unnest(['patient_id', 'encounter_id']), 'null', count(*), 'rejected'
    FROM conditions_stage
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
    UNION ALL
    SELECT 'medications', 'total_cost', 'negative', count(*), 'warned' FROM medications_stage WHERE total_cost > 0
    UNION ALL
    SELECT 'claims_transactions', 'payments', 'negative', count(*), 'warned'
    FROM claims_transactions_stage
    WHERE claims_transaction_id IS NOT NULL AND payments > 0
)
SELECT
    * EXCLUDE (outcome),
    if(outcome = 'rejected', exposed_rows, 0) AS rejected,
    if(outcome = 'warned', exposed_rows, 0) AS warned,
    if(outcome = 'missed', exposed_rows, 0) AS missed
FROM trials
