WITH files AS (
    SELECT
        *,
        [upper(trim(name)) FOR name IN string_split(value, ',')] AS found,
        [upper(trim(name)) FOR name IN string_split(header, ',')] AS expected
    FROM (
        SELECT run_name, entity, value, count(*) - 1 AS header_repeats
        FROM csv_lines
        GROUP BY ALL
        HAVING min(line_no) = 1)
    JOIN (
        SELECT spec_json ->> 'name' AS entity, spec_json ->> 'header' AS header
        FROM table_specs
        WHERE starts_with(spec_path, 'sources/')) USING (entity)
)
SELECT
    run_name,
    entity,
    CASE
        WHEN value = header THEN 'same'
        WHEN found = expected THEN 'respelled'
        WHEN list_has_all(found, expected) AND list_has_all(expected, found) THEN 'reordered'
        ELSE 'changed'
    END AS status,
    list_sort(list_distinct([name FOR name IN found IF NOT list_contains(expected, name)])) AS added,
    list_sort(list_distinct([name FOR name IN expected IF NOT list_contains(found, name)])) AS missing,
    NOT regexp_matches(value, '^(Id|START),') AS escapes_filter,
    header_repeats
FROM files
