SELECT
    run_name,
    nullif(fields[list_position(names, 'START')], '') AS start_text,
    nullif(fields[list_position(names, 'STOP')], '') AS stop_text,
    nullif(fields[list_position(names, 'PATIENT')], '') AS patient,
    nullif(fields[list_position(names, 'ENCOUNTER')], '') AS encounter,
    nullif(fields[list_position(names, 'SYSTEM')], '') AS system,
    nullif(fields[list_position(names, 'CODE')], '') AS code,
    nullif(fields[list_position(names, 'DESCRIPTION')], '') AS description,
    list_sort([
        pair[1] || '=' || pair[2] FOR pair IN list_zip(names, fields)
        IF pair[2] <> '' AND pair[1] NOT IN ('START', 'STOP', 'PATIENT', 'ENCOUNTER', 'SYSTEM', 'CODE', 'DESCRIPTION')
    ]) AS added_fields
FROM headed_lines
WHERE entity = 'conditions' AND is_data AND len(fields) = len(names)
