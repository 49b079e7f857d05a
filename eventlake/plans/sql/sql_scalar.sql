-- string, date and math functions per event
SELECT event_id, upper(trim(domain)) AS domain_clean, length(line) AS line_chars,
       CASE WHEN "timestamp" IS NOT NULL THEN regexp_extract("timestamp", '^([0-9]{4})-', 1) END AS year_text,
       CAST(event_time AS DATE) AS day,
       dayofweek(event_time) + 1 AS day_of_week,
       round(CAST(data_id AS DOUBLE) / 1000000, 2) AS entity_millions,
       abs(data_id % 97) AS entity_bucket
FROM latest_events
