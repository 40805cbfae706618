SELECT
    system,
    condition_code,
    gender,
    count(DISTINCT patient_id) AS patient_count,
    population,
    patient_count / population AS prevalence
FROM conditions_stage
JOIN (SELECT patient_id, gender, count(*) OVER (PARTITION BY gender) AS population FROM current_patients)
    USING (patient_id)
WHERE encounter_id IS NOT NULL AND condition_code IS NOT NULL
GROUP BY system, condition_code, gender, population
