-- monthly plan changes from plan to plan
WITH c AS (
    SELECT strftime(event_time, '%Y-%m') AS month,
           CASE WHEN json_type(line, '$.data.old_plan') = 'VARCHAR' THEN line ->> '$.data.old_plan' END AS from_plan,
           CASE WHEN json_type(line, '$.data.new_plan') = 'VARCHAR' THEN line ->> '$.data.new_plan' END AS to_plan
    FROM latest_events WHERE domain = 'account' AND event_type = 'plan-change' AND event_time IS NOT NULL
)
SELECT month, from_plan,
       count(*) FILTER (WHERE to_plan = 'free') AS to_free,
       count(*) FILTER (WHERE to_plan = 'starter') AS to_starter,
       count(*) FILTER (WHERE to_plan = 'team') AS to_team,
       count(*) FILTER (WHERE to_plan = 'business') AS to_business,
       count(*) FILTER (WHERE to_plan = 'enterprise') AS to_enterprise,
       count(*) FILTER (WHERE to_plan IS NULL OR to_plan NOT IN ('free', 'starter', 'team', 'business', 'enterprise')) AS to_other
FROM c GROUP BY month, from_plan
