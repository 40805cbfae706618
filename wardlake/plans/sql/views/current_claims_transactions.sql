SELECT *
FROM claims_transactions_stage
WHERE claims_transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claims_transaction_id
    ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
