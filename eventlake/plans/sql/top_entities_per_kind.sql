-- the ten most active entities of each kind, ties to the smaller id
SELECT domain, event_type, rank, data_id, events FROM (
    SELECT domain, event_type, data_id, count(*) AS events,
           row_number() OVER (PARTITION BY domain, event_type ORDER BY count(*) DESC, data_id) AS rank
    FROM latest_events WHERE data_id IS NOT NULL
    GROUP BY domain, event_type, data_id
) WHERE rank <= 10
