-- Valid landing lines and the latest version of every event, in DuckDB SQL.
-- A list of CTEs; a report's SQL is run after it as: WITH <this>, report AS (<report>) ...
parsed AS (
    SELECT file_name, line_no, landed_at, line,
           CASE WHEN json_valid(line) THEN json_type(line) END AS doc_type
    FROM landing_lines
),
valid_lines AS (
    SELECT file_name, line_no, landed_at, line,
           line ->> '$.event_id' AS event_id,
           CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN line ->> '$.timestamp' END AS "timestamp",
           CASE WHEN json_type(line, '$.domain') = 'VARCHAR' THEN line ->> '$.domain' END AS domain,
           CASE WHEN json_type(line, '$.event_type') = 'VARCHAR' THEN line ->> '$.event_type' END AS event_type,
           CASE WHEN json_type(line, '$.data.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(line, '$.data.id') AS BIGINT) END AS data_id
    FROM parsed
    WHERE doc_type = 'OBJECT' AND json_type(line, '$.event_id') = 'VARCHAR'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY "timestamp" DESC NULLS LAST, line DESC, landed_at ASC
    ) AS rn
    FROM valid_lines
),
latest_events AS (
    SELECT event_id, "timestamp", domain, event_type, data_id, line,
           substr("timestamp", 1, 4) AS year, substr("timestamp", 6, 2) AS month,
           substr("timestamp", 9, 2) AS day, landed_at,
           CASE
               WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}')
                   THEN TRY_CAST("timestamp" AS TIMESTAMP)
               WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                   THEN TRY_CAST(regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1)
                        || ' ' || regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 2) AS TIMESTAMP)
           END AS event_time
    FROM ranked
    WHERE rn = 1
)
