WITH charges AS (
    SELECT row_id, procedure_code, amount, ingest_time < TIMESTAMPTZ '2024-10-01 00:00:00+00' AS trains
    FROM claims_transactions_stage
    WHERE type = 'CHARGE' AND amount IS NOT NULL
),
quartiles AS (
    SELECT
        procedure_code,
        grouping(procedure_code) = 1 AS pooled,
        count(*) AS size,
        list(amount ORDER BY amount)[(size + 3) // 4]::DECIMAL(28,2) AS q1,
        list(amount ORDER BY amount)[(3 * size + 3) // 4]::DECIMAL(28,2) AS q3
    FROM charges
    WHERE trains
    GROUP BY ROLLUP (procedure_code)
),
placed AS (
    SELECT
        charges.*,
        coalesce(own.q1, (SELECT q1 FROM quartiles WHERE pooled)) AS low,
        coalesce(own.q3, (SELECT q3 FROM quartiles WHERE pooled)) AS high
    FROM charges
    LEFT JOIN quartiles own ON own.procedure_code = charges.procedure_code AND size >= 20
    WHERE NOT trains
)
SELECT
    row_id,
    procedure_code,
    amount,
    (low - 3 * (high - low))::DECIMAL(28,2) AS lower_bound,
    (high + 3 * (high - low))::DECIMAL(28,2) AS upper_bound,
    coalesce(amount < lower_bound OR amount > upper_bound, false) AS is_outlier
FROM placed
