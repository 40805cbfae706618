SELECT
    row_number() OVER (ORDER BY payer_coverage, total_claim_cost, row_id)::INT AS position,
    row_id,
    encounter_id,
    patient_id,
    total_claim_cost,
    payer_coverage
FROM encounters_stage
WHERE encounter_class = 'inpatient' AND total_claim_cost >= 1000
    AND patient_id IS NOT NULL AND payer_coverage IS NOT NULL
QUALIFY position <= 10
