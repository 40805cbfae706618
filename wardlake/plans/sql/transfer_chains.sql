WITH RECURSIVE charges AS (
    SELECT
        charge_id,
        count(*) FILTER (type = 'CHARGE') > 0 AS is_root,
        if(is_root, NULL, min(transfer_out_id) FILTER (type = 'TRANSFERIN')) AS parent
    FROM current_claims_transactions
    WHERE charge_id IS NOT NULL
    GROUP BY 1
),
descended AS (
    SELECT
        charge_id,
        if(is_root, 'rooted', 'broken') AS status,
        if(is_root, charge_id, NULL) AS root_charge_id,
        if(is_root, 0, NULL) AS hops
    FROM charges
    WHERE parent IS NULL OR parent NOT IN (SELECT charge_id FROM charges)
    UNION ALL
    SELECT charges.charge_id, status, root_charge_id, hops + 1
    FROM charges
    JOIN descended ON parent = descended.charge_id
)
SELECT charge_id, coalesce(status, 'loop') AS status, root_charge_id, hops
FROM charges
LEFT JOIN descended USING (charge_id)
