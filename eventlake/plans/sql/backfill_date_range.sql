-- raw rows whose partition day lies in [2024-04-01, 2024-04-08)
SELECT event_id, "timestamp", domain, event_type, data_id, line, year, month, day FROM latest_events
WHERE regexp_full_match(year || '-' || month || '-' || day, '\d{4}-\d{2}-\d{2}')
  AND TRY_CAST(year || '-' || month || '-' || day AS DATE) >= DATE '2024-04-01'
  AND TRY_CAST(year || '-' || month || '-' || day AS DATE) < DATE '2024-04-08'
