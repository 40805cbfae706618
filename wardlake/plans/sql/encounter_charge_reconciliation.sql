WITH charges AS (
    SELECT appointment_id AS encounter_id, count(*) AS entries, sum(amount) AS total
    FROM current_claims_transactions
    WHERE type = 'CHARGE' AND appointment_id IS NOT NULL
    GROUP BY 1
)
SELECT
    encounter_id,
    total_claim_cost,
    coalesce(entries, 0) AS charge_count,
    coalesce(total, 0)::DECIMAL(28,2) AS charged,
    CASE
        WHEN row_id IS NULL THEN 'no_encounter'
        WHEN entries IS NULL THEN 'no_charges'
        WHEN abs(total_claim_cost - charged) < 0.005 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM current_encounters
FULL JOIN charges USING (encounter_id)
