WITH runs AS (
    SELECT
        run_name,
        list(DISTINCT entity) AS entities,
        count(*) FILTER (raw.file_size = 0) AS empty_files,
        count(*) FILTER (landed.file_path IS NULL) AS unlanded_files,
        count(*) FILTER (landed.file_size <> raw.file_size) AS size_mismatches
    FROM run_files raw
    LEFT JOIN file_listing landed ON landed.file_path = landing_path
    GROUP BY 1
)
SELECT
    run_name,
    len(entities) AS entity_count,
    [
        name FOR name IN [
            'claims', 'claims_transactions', 'conditions', 'devices', 'encounters',
            'imaging_studies', 'medications', 'patients', 'payers']
        IF NOT list_contains(entities, name)
    ] AS missing_entities,
    empty_files,
    unlanded_files,
    size_mismatches,
    entity_count >= 18 AND len(missing_entities) + empty_files + unlanded_files + size_mismatches = 0 AS complete
FROM runs
