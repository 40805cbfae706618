SELECT entity, run_name, file_time, value
FROM csv_lines
WHERE NOT regexp_matches(value, '^(Id|START),') AND entity IN (
    'patients', 'encounters', 'claims_transactions', 'conditions', 'medications',
    'claims', 'devices', 'payers', 'imaging_studies')
