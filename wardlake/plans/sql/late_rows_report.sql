SELECT
    late.row_id,
    late.claims_transaction_id,
    late.file_metadata.file_path,
    late.ingest_time,
    max(known.file_metadata.file_modification_time) AS newest_known_time,
    (epoch_us(newest_known_time) - epoch_us(min(late.file_metadata.file_modification_time))) // 1000000
        AS seconds_behind
FROM claims_transactions_stage late
JOIN claims_transactions_stage known USING (claims_transaction_id)
WHERE known.ingest_time < late.ingest_time
    AND known.file_metadata.file_modification_time > late.file_metadata.file_modification_time
GROUP BY 1, 2, 3, 4
