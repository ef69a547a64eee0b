SELECT event_id, user_id, event_type, count(*) OVER (PARTITION BY user_id, event_type) AS n_uses
FROM events
WHERE user_id IS NOT NULL AND event_type NOT IN ('null', 'undefined')
QUALIFY n_uses <= 8
