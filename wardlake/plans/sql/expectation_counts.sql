WITH declared AS (
    SELECT entity, action, unnest(json_extract(spec -> 'expectations' -> action, '$[*]')) ->> 'description' AS name
    FROM (SELECT *, unnest(['warn', 'drop', 'fail']) AS action FROM source_specs)
)
SELECT
    entity,
    name AS rule_name,
    action,
    count(*) FILTER (ok) AS passed_records,
    count(*) FILTER (NOT ok) AS failed_records
FROM declared
LEFT JOIN (SELECT entity, unnest(checks, recursive := true) FROM rule_checks) USING (entity, name, action)
GROUP BY ALL
