SELECT
    *,
    [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM csv_lines
