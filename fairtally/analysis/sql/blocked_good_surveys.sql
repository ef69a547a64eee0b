-- uses: rated_surveys, survey_walks
SELECT w.task_id, w.walk, w.lead_id, blocker.task_id AS blocking_task_id, blocker.lead_id AS blocking_lead_id,
       (date_diff('second', blocker.finished_at, w.finished_at) // 86400)::INT AS gap_days,
       (blocker.duration_seconds > 300 AND blocker.finish_rate > 0.95) IS TRUE AS blocker_good
FROM survey_walks w JOIN rated_surveys blocker ON blocker.task_id = w.previous_id
WHERE NOT w.kept AND w.duration_seconds > 300 AND w.finish_rate > 0.95
  AND w.task_id IN (SELECT task_id FROM rated_surveys WHERE id_card IS NOT NULL)
