SELECT
    encounter_id,
    patient_id,
    if((encounter_start_date AT TIME ZONE 'UTC')::DATE > deathdate, ['after_death'], [])
        || if((encounter_start_date AT TIME ZONE 'UTC')::DATE < birthdate, ['before_birth'], [])
        || if(encounter_end_date < encounter_start_date, ['ends_before_start'], [])
        || if(encounter_start_date IS NULL, ['start_missing'], []) AS findings
FROM current_encounters
LEFT JOIN current_patients USING (patient_id)
WHERE len(findings) > 0
