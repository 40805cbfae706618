SELECT *, if(status = 'loaded', data_lines, 0) AS loaded_rows FROM encounter_files
