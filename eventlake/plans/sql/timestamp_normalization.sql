-- each event's text timestamp as a typed wall-clock time and its zone suffix
SELECT event_id, "timestamp", event_time,
       CASE WHEN event_time IS NOT NULL AND regexp_extract("timestamp", '(Z|[+-]\d{2}:\d{2})$', 1) <> ''
                 AND regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
            THEN regexp_extract("timestamp", '(Z|[+-]\d{2}:\d{2})$', 1) END AS zone_suffix
FROM latest_events
