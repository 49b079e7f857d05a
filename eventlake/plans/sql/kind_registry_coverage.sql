-- kinds seen in the feed against the registry
WITH seen AS (SELECT domain, event_type, count(*) AS n FROM latest_events GROUP BY ALL)
SELECT coalesce(k.domain, s.domain) AS domain, coalesce(k.event_type, s.event_type) AS event_type,
       k.kind_id, coalesce(s.n, 0) AS rows,
       CASE WHEN k.kind_id IS NULL THEN 'unregistered'
            WHEN NOT k.active AND coalesce(s.n, 0) > 0 THEN 'retired_but_seen'
            WHEN NOT k.active THEN 'retired'
            WHEN coalesce(s.n, 0) = 0 THEN 'silent'
            ELSE 'ok' END AS status
FROM seen s FULL OUTER JOIN event_kinds k ON s.domain = k.domain AND s.event_type = k.event_type
