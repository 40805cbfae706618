SELECT 'patients' AS entity, row_id, name AS column_name, value[1] AS type, value[2] AS text
FROM (
    UNPIVOT (
        SELECT row_id, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR]
        FROM patients_stage)
    ON * EXCLUDE (row_id, file_metadata, ingest_time))
UNION ALL
SELECT 'encounters' AS entity, row_id, name AS column_name, value[1] AS type, value[2] AS text
FROM (
    UNPIVOT (
        SELECT row_id, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR]
        FROM encounters_stage)
    ON * EXCLUDE (row_id, file_metadata, ingest_time))
UNION ALL
SELECT 'conditions' AS entity, row_id, name AS column_name, value[1] AS type, value[2] AS text
FROM (
    UNPIVOT (
        SELECT row_id, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR]
        FROM conditions_stage)
    ON * EXCLUDE (row_id, file_metadata, ingest_time))
UNION ALL
SELECT 'medications' AS entity, row_id, name AS column_name, value[1] AS type, value[2] AS text
FROM (
    UNPIVOT (
        SELECT row_id, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR]
        FROM medications_stage)
    ON * EXCLUDE (row_id, file_metadata, ingest_time))
UNION ALL
SELECT 'claims_transactions' AS entity, row_id, name AS column_name, value[1] AS type, value[2] AS text
FROM (
    UNPIVOT (
        SELECT row_id, [typeof(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id))::VARCHAR]
        FROM claims_transactions_stage)
    ON * EXCLUDE (row_id, file_metadata, ingest_time))
