SELECT * EXCLUDE (run_name, file_time)
FROM typed_encounters
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY file_time DESC, encounter_start_date DESC, encounter_end_date DESC, patient_id DESC,
        organization_id DESC, provider_id DESC, payer_id DESC, encounter_class DESC, encounter_code DESC,
        description DESC, base_encounter_cost DESC, total_claim_cost DESC, payer_coverage DESC,
        reason_code DESC, reason_description DESC) = 1
