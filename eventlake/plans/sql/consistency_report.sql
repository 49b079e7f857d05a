-- events whose versions disagree on kind, entity or domain
SELECT event_id, count(*) AS versions,
       count(DISTINCT (coalesce(domain, '<null>'), coalesce(event_type, '<null>'), coalesce(CAST(data_id AS VARCHAR), '<null>'),
                       domain IS NULL, event_type IS NULL, data_id IS NULL)) AS variants,
       list_sort(list(DISTINCT domain) FILTER (WHERE domain IS NOT NULL)) AS domains,
       list_sort(list(DISTINCT data_id) FILTER (WHERE data_id IS NOT NULL)) AS data_ids
FROM valid_lines GROUP BY event_id
HAVING count(DISTINCT (coalesce(domain, '<null>'), coalesce(event_type, '<null>'), coalesce(CAST(data_id AS VARCHAR), '<null>'),
                       domain IS NULL, event_type IS NULL, data_id IS NULL)) > 1
