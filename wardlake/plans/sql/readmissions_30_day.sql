WITH stays AS (
    SELECT encounter_id, patient_id, encounter_start_date AS admitted_at, encounter_end_date AS discharged_at
    FROM current_encounters
    WHERE lower(trim(encounter_class, ' ')) = 'inpatient' AND encounter_end_date >= encounter_start_date
)
SELECT
    stay.encounter_id,
    stay.patient_id,
    stay.discharged_at,
    later.encounter_id AS next_encounter_id,
    later.admitted_at AS next_admitted_at,
    coalesce(later.admitted_at <= stay.discharged_at + INTERVAL 720 HOURS, false) AS readmitted
FROM stays stay
ASOF LEFT JOIN (SELECT patient_id, admitted_at, min(encounter_id) AS encounter_id FROM stays GROUP BY 1, 2) later
    ON later.patient_id = stay.patient_id AND later.admitted_at > stay.discharged_at
