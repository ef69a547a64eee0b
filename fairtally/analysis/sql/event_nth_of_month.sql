SELECT user_id, event_type, date_trunc('month', ts)::DATE AS month, event_id, date_trunc('second', ts) AS reached_at,
       count(*) OVER (PARTITION BY user_id, event_type, month) AS n_events
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('signup', 'purchase')
QUALIFY row_number() OVER (PARTITION BY user_id, event_type, month ORDER BY reached_at, event_id)
        = CASE event_type WHEN 'signup' THEN 2 ELSE 3 END
