-- uses: task_questions
SELECT research_apply_id, count(DISTINCT xy_id) AS n_required,
       count(DISTINCT xy_id) FILTER (has_plain OR has_photo) AS n_answered, n_answered / n_required AS finish_rate
FROM task_questions
WHERE NOT exempt
GROUP BY research_apply_id
