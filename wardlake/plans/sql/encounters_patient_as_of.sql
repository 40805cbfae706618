SELECT
    visit.row_id,
    visit.encounter_id,
    visit.patient_id,
    visit.ingest_time,
    CASE
        WHEN patient.row_id IS NOT NULL THEN 'known'
        WHEN visit.patient_id IN (SELECT patient_id FROM patients_stage) THEN 'later'
        ELSE 'never'
    END AS status,
    patient.row_id AS patient_row_id,
    address,
    city,
    zip,
    income
FROM encounters_stage visit
LEFT JOIN patients_stage patient ON patient.patient_id = visit.patient_id AND patient.ingest_time <= visit.ingest_time
QUALIFY row_number() OVER (
    PARTITION BY visit.row_id
    ORDER BY patient.file_metadata.file_modification_time DESC NULLS LAST, patient.row_id DESC) = 1
