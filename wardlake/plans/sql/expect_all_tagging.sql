SELECT
    row_id,
    encounter_id,
    if(encounter_id IS NULL, ['encounter_id_null'], [])
        || if(patient_id IS NULL, ['encounter_patient_id_null'], [])
        || if(total_claim_cost <> 0, [], ['total_claim_cost_zero']) AS failed_rules,
    CASE
        WHEN encounter_id IS NULL OR patient_id IS NULL THEN 'dropped'
        WHEN total_claim_cost <> 0 THEN 'passed'
        ELSE 'warned'
    END AS outcome
FROM encounters_stage
