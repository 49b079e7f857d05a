-- distinct kinds with rows, days covered and published dataset name
SELECT domain, event_type, any_value(CASE WHEN domain IS NULL THEN '%null' WHEN domain = '' THEN '%empty' ELSE list_aggregate(list_transform(string_split(domain, ''), lambda c: CASE WHEN regexp_full_match(c, '[A-Za-z0-9_-]') THEN c ELSE regexp_replace(hex(encode(c)), '(..)', '%\1', 'g') END), 'string_agg', '') END || '.' || CASE WHEN event_type IS NULL THEN '%null' WHEN event_type = '' THEN '%empty' ELSE list_aggregate(list_transform(string_split(event_type, ''), lambda c: CASE WHEN regexp_full_match(c, '[A-Za-z0-9_-]') THEN c ELSE regexp_replace(hex(encode(c)), '(..)', '%\1', 'g') END), 'string_agg', '') END) AS shard, count(*) AS rows,
       count(DISTINCT (coalesce(year, '<null>'), coalesce(month, '<null>'), coalesce(day, '<null>'),
                       year IS NULL, month IS NULL, day IS NULL)) AS days
FROM latest_events GROUP BY domain, event_type
