-- uses: task_questions
SELECT version_id, xy_id, count(*) AS n_tasks, count(*) FILTER (exempt) AS n_exempt,
       count(*) FILTER (NOT exempt AND has_plain) AS n_plain,
       count(*) FILTER (NOT exempt AND NOT has_plain AND has_photo) AS n_photo_only,
       n_tasks - n_exempt - n_plain - n_photo_only AS n_missing,
       n_missing / nullif(n_tasks - n_exempt, 0) AS miss_rate
FROM task_questions
GROUP BY version_id, xy_id
