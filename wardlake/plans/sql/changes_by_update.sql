WITH ranked AS MATERIALIZED (
    SELECT
        encounter_id,
        ingest_time,
        struct_pack(*COLUMNS(* EXCLUDE (row_id, file_metadata, ingest_time))) AS content,
        row_number() OVER (ORDER BY file_metadata.file_modification_time NULLS FIRST, row_id) AS newness
    FROM encounters_stage
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
),
effects AS (
    SELECT
        sent.ingest_time,
        CASE
            WHEN max(held.newness) IS NULL THEN 'inserted'
            WHEN max(held.newness) > max(sent.newness) THEN 'outdated'
            WHEN arg_max(held.content, held.newness) IS DISTINCT FROM arg_max(sent.content, sent.newness) THEN 'updated'
            ELSE 'resent'
        END AS effect
    FROM ranked sent
    LEFT JOIN ranked held ON held.encounter_id = sent.encounter_id AND held.ingest_time < sent.ingest_time
    GROUP BY sent.encounter_id, sent.ingest_time
)
SELECT
    ingest_time,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'updated') AS updated,
    count(*) FILTER (effect = 'resent') AS resent,
    count(*) FILTER (effect = 'outdated') AS outdated
FROM effects
GROUP BY 1
