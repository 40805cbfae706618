WITH trials (entity, row_id, description, "constraint", null_ok, holds) AS (
    SELECT entity, row_id, column_name || '_null', format('`{}` IS NOT NULL', column_name), false, text IS NOT NULL
    FROM staged_cells
    UNION ALL
    SELECT entity, row_id, column_name || '_negative', format('`{}` >= 0', column_name), true, text::DOUBLE >= 0
    FROM staged_cells
    WHERE regexp_matches(type, 'BIGINT|DOUBLE|DECIMAL')
    UNION ALL
    SELECT entity, row_id, column_name || '_padded', format('`{0}` = trim(`{0}`)', column_name), true,
        text = trim(text, ' ')
    FROM staged_cells
    WHERE type = 'VARCHAR'
)
SELECT
    entity,
    description,
    "constraint",
    null_ok,
    count(holds) AS tested_rows,
    count(*) FILTER (NOT holds) AS violating_rows,
    count(*) FILTER (NOT holds AND list_bool_and([each.ok FOR each IN checks])) AS unflagged_rows
FROM trials
JOIN rule_checks USING (entity, row_id)
GROUP BY 1, 2, 3, 4
HAVING unflagged_rows > 0 AND violating_rows <= 0.1 * tested_rows
