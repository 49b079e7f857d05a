-- the 20 most common status-change reasons after clean-up
WITH r AS (
    SELECT regexp_replace(trim(lower(nfc_normalize(line ->> '$.data.reason')), E' \t\n\r\x0b\x0c'), '\s+', ' ', 'g') AS reason
    FROM latest_events
    WHERE domain = 'account' AND event_type = 'status-change' AND json_type(line, '$.data.reason') = 'VARCHAR'
), c AS (
    SELECT reason, count(*) AS events FROM r WHERE reason <> '' GROUP BY reason
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, reason) AS INTEGER) AS rank, reason, events
FROM c QUALIFY rank <= 20
