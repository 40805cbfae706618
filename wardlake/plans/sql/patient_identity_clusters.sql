WITH RECURSIVE numbers AS (
    SELECT patient_id, name, lower(trim(value, ' ')) AS number
    FROM (UNPIVOT (SELECT patient_id, ssn, drivers, passport FROM current_patients) ON ssn, drivers, passport)
    WHERE number NOT IN ('', '000-00-0000')
),
links AS (
    SELECT one.patient_id AS near, other.patient_id AS far FROM numbers one JOIN numbers other USING (name, number)
),
reached AS (
    SELECT patient_id, patient_id AS member FROM current_patients
    UNION
    SELECT patient_id, far FROM reached JOIN links ON near = member
)
SELECT patient_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
