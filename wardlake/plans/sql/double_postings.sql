WITH copies AS (
    SELECT * EXCLUDE (row_id, file_metadata, ingest_time, claims_transaction_id), list(claims_transaction_id) AS ids
    FROM current_claims_transactions
    WHERE charge_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    unnest(list_sort(ids)[2:]) AS claims_transaction_id,
    list_min(ids) AS original_id,
    charge_id,
    type,
    coalesce(amount, payments, adjustments, transfers) AS overstated
FROM copies
