WITH tied AS (
    SELECT file_metadata.file_modification_time, * EXCLUDE (row_id, file_metadata, ingest_time)
    FROM encounters_stage
    WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY encounter_id ORDER BY file_metadata.file_modification_time DESC NULLS LAST) = 1
),
differences AS (
    SELECT encounter_id, list(name ORDER BY name) AS differing_columns
    FROM (
        UNPIVOT (SELECT encounter_id, count(DISTINCT [COLUMNS(* EXCLUDE (encounter_id))]) FROM tied GROUP BY 1)
        ON COLUMNS(* EXCLUDE (encounter_id)))
    WHERE value > 1
    GROUP BY 1
)
SELECT encounter_id, file_modification_time, count(*) AS tied_rows, count(DISTINCT tied) AS versions, differing_columns
FROM tied
JOIN differences USING (encounter_id)
GROUP BY ALL
