SELECT
    file_time,
    nullif(fields[1], '') AS claims_transaction_id,
    nullif(fields[2], '') AS claim_id,
    TRY_CAST(regexp_extract(fields[3], '^-?\d+$') AS BIGINT) AS charge_id,
    nullif(fields[4], '') AS patient_id,
    nullif(fields[5], '') AS type,
    TRY_CAST(fields[6] AS DECIMAL(18,2)) AS amount,
    nullif(fields[7], '') AS method,
    TRY_CAST(regexp_extract(fields[8], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS from_date,
    TRY_CAST(regexp_extract(fields[9], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS to_date,
    nullif(fields[10], '') AS place_of_service,
    nullif(fields[11], '') AS procedure_code,
    nullif(fields[12], '') AS modifier1,
    nullif(fields[13], '') AS modifier2,
    TRY_CAST(regexp_extract(fields[14], '^-?\d+$') AS BIGINT) AS diagnosisref1,
    TRY_CAST(regexp_extract(fields[15], '^-?\d+$') AS BIGINT) AS diagnosisref2,
    TRY_CAST(regexp_extract(fields[16], '^-?\d+$') AS BIGINT) AS diagnosisref3,
    TRY_CAST(regexp_extract(fields[17], '^-?\d+$') AS BIGINT) AS diagnosisref4,
    TRY_CAST(regexp_extract(fields[18], '^-?\d+$') AS BIGINT) AS units,
    TRY_CAST(regexp_extract(fields[19], '^-?\d+$') AS BIGINT) AS department_id,
    nullif(fields[20], '') AS notes,
    TRY_CAST(fields[21] AS DECIMAL(18,2)) AS unit_amount,
    TRY_CAST(regexp_extract(fields[22], '^-?\d+$') AS BIGINT) AS transfer_out_id,
    nullif(fields[23], '') AS transfer_type,
    TRY_CAST(fields[24] AS DECIMAL(18,2)) AS payments,
    TRY_CAST(fields[25] AS DECIMAL(18,2)) AS adjustments,
    TRY_CAST(fields[26] AS DECIMAL(18,2)) AS transfers,
    TRY_CAST(fields[27] AS DECIMAL(18,2)) AS outstanding,
    nullif(fields[28], '') AS appointment_id,
    nullif(fields[29], '') AS line_note,
    nullif(fields[30], '') AS patient_insurance_id,
    TRY_CAST(regexp_extract(fields[31], '^-?\d+$') AS BIGINT) AS fee_schedule_id,
    nullif(fields[32], '') AS provider_id,
    nullif(fields[33], '') AS supervising_provider_id
FROM positional_lines
WHERE entity = 'claims_transactions'
