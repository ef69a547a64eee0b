-- uses: applications_by_cooldown, eligible_tasks, scored_applications
WITH candidates AS (
    SELECT task_id, bank_id, unnest([30, 60, 90, 100, 120, 180]) AS cooldown_days
    FROM eligible_tasks
    WHERE manager_id IS NOT NULL AND mobile IS NOT NULL AND id_card IS NOT NULL AND applied_at >= DATE '2019-09-20'
)
SELECT c.cooldown_days, c.bank_id, count(*) AS n_candidates, count(setting.task_id) AS n_scored,
       count(setting.task_id) FILTER (today.task_id IS NULL) AS n_gained,
       count(today.task_id) FILTER (setting.task_id IS NULL) AS n_lost
FROM candidates c
LEFT JOIN applications_by_cooldown setting ON setting.task_id = c.task_id AND setting.cooldown_days = c.cooldown_days
LEFT JOIN scored_applications today ON today.task_id = c.task_id
GROUP BY ALL
