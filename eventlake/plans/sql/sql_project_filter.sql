-- timestamp layouts of shop and billing events outside the order flow
SELECT event_id, domain, event_type,
       CASE WHEN "timestamp" IS NULL THEN 'missing'
            WHEN "timestamp" LIKE '____-__-__T__:__:__' THEN 'iso'
            WHEN "timestamp" LIKE '____-__-__ __:__:__' THEN 'space'
            WHEN "timestamp" LIKE '____-__-__' THEN 'date_only'
            ELSE 'other' END AS timestamp_layout,
       data_id IS NULL AS without_entity
FROM latest_events
WHERE domain IN ('shop', 'billing') AND event_type NOT LIKE 'order-%'
