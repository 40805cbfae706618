SELECT
    line.* REPLACE ([trim(field, ' ' || chr(9)) FOR field IN line.fields] AS fields),
    [upper(trim(name, ' ' || chr(9))) FOR name IN head.fields] AS names,
    line.value NOT IN ('', head.value) AS is_data
FROM split_lines line
JOIN split_lines head ON (head.run_name, head.entity, head.line_no) = (line.run_name, line.entity, 1)
