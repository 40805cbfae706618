WITH sent AS (
    SELECT charge_id, count(*) AS entries, sum(transfers) AS total
    FROM current_claims_transactions
    WHERE type = 'TRANSFEROUT'
    GROUP BY 1
),
received AS (
    SELECT transfer_out_id AS charge_id, count(*) AS entries, sum(transfers) AS total
    FROM current_claims_transactions
    WHERE type = 'TRANSFERIN'
    GROUP BY 1
)
SELECT
    charge_id,
    coalesce(sent.entries, 0) AS out_entries,
    coalesce(received.entries, 0) AS in_entries,
    coalesce(sent.total, 0)::DECIMAL(28,2) AS out_amount,
    coalesce(received.total, 0)::DECIMAL(28,2) AS in_amount,
    CASE
        WHEN in_entries = 0 THEN 'not_received'
        WHEN out_entries = 0 THEN 'not_sent'
        WHEN in_entries + out_entries > 2 THEN 'several'
        WHEN in_amount <> out_amount THEN 'amount_differs'
        ELSE 'paired'
    END AS status
FROM sent
FULL JOIN received USING (charge_id)
WHERE charge_id IS NOT NULL
