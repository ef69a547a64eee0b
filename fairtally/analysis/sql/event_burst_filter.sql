WITH timed AS MATERIALIZED (
    SELECT row_number() OVER () AS position, event_id, user_id, event_type, date_trunc('second', ts) AS event_time
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), measured AS (
    SELECT * EXCLUDE (position),
           (SELECT min(abs(date_diff('second', other.event_time, e.event_time))) FROM timed other
            WHERE other.user_id = e.user_id AND other.position <> e.position) AS nearest_gap_seconds
    FROM timed e
)
SELECT * FROM measured WHERE (nearest_gap_seconds <= 180) IS NOT TRUE
