WITH periods AS (
    SELECT
        patient_id,
        medication_code,
        row_id,
        total_cost,
        medication_start_date AS starts,
        coalesce(medication_stop_date, TIMESTAMPTZ 'infinity') AS stops
    FROM current_medications
    WHERE patient_id IS NOT NULL AND medication_code IS NOT NULL AND stops >= starts
),
openings AS (
    SELECT patient_id, medication_code, starts
    FROM periods
    QUALIFY coalesce(starts > max(stops) OVER (
        PARTITION BY patient_id, medication_code
        ORDER BY starts, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT
    patient_id,
    medication_code,
    openings.starts AS episode_start,
    nullif(max(stops), TIMESTAMPTZ 'infinity') AS episode_end,
    count(*) AS prescriptions,
    coalesce(sum(total_cost), 0)::DECIMAL(28,2) AS total_cost
FROM periods
ASOF JOIN openings USING (patient_id, medication_code, starts)
GROUP BY 1, 2, 3
