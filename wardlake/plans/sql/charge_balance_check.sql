SELECT
    charge_id,
    coalesce(sum(amount) FILTER (type IN ('CHARGE', 'TRANSFERIN')), 0)::DECIMAL(28,2) AS opened,
    coalesce(sum(payments) FILTER (type = 'PAYMENT'), 0)::DECIMAL(28,2) AS paid,
    coalesce(sum(adjustments) FILTER (type = 'ADJUSTMENT'), 0)::DECIMAL(28,2) AS adjusted,
    coalesce(sum(transfers) FILTER (type = 'TRANSFEROUT'), 0)::DECIMAL(28,2) AS transferred,
    (opened - paid - adjusted - transferred)::DECIMAL(28,2) AS balance,
    first(outstanding ORDER BY to_date DESC NULLS LAST, row_id DESC) AS reported,
    coalesce(reported = balance, false) AS agrees
FROM current_claims_transactions
WHERE charge_id IS NOT NULL
GROUP BY 1
