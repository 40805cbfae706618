SELECT
    payer_id,
    date_trunc('month', encounter_start_date AT TIME ZONE 'UTC')::DATE AS month_start,
    count(*) AS encounter_count,
    coalesce(sum(TRY_CAST(total_claim_cost::VARCHAR AS DECIMAL(28,2))), 0)::DECIMAL(28,2) AS total_cost,
    coalesce(sum(TRY_CAST(payer_coverage::VARCHAR AS DECIMAL(28,2))), 0)::DECIMAL(28,2) AS total_coverage
FROM current_encounters
GROUP BY 1, 2
