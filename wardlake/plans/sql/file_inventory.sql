SELECT
    file_path,
    run_name,
    try_strptime(regexp_extract(run_name, '^\d{4}(_\d\d){2}T\d\d(_\d\d){2}Z$'), '%Y_%m_%dT%H_%M_%SZ')
        AT TIME ZONE 'UTC' AS run_time,
    entity,
    landing_path,
    file_size,
    modified_at
FROM run_files
