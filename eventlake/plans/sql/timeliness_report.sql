-- per registered kind: events landing later than allowed and events dated in the future
WITH d AS (
    SELECT k.kind_id, k.max_delay_minutes, e.event_time, e.landed_at, epoch_us(e.landed_at - e.event_time) AS delay_us
    FROM latest_events e JOIN event_kinds k ON e.domain = k.domain AND e.event_type = k.event_type
    WHERE e.event_time IS NOT NULL
)
SELECT kind_id, count(*) AS rows_checked,
       count(*) FILTER (WHERE delay_us > CAST(max_delay_minutes AS BIGINT) * 60000000) AS rows_late,
       count(*) FILTER (WHERE event_time > landed_at) AS rows_future,
       CASE WHEN max(delay_us) > 0 THEN CAST(floor(max(delay_us) / 60000000.0) AS BIGINT) END AS max_delay_minutes_seen
FROM d GROUP BY kind_id
