-- One walk over all applications, which loading month by month has to equal.
-- uses: application_walks
SELECT bank_id, contact AS mobile, count(*) AS n_seen, count(*) FILTER (kept) AS n_kept,
       arg_max(task_id, apply_date) FILTER (kept) AS last_kept_task_id,
       max(apply_date) FILTER (kept) AS last_kept_date, last_kept_date + 100 AS next_eligible_date
FROM application_walks
WHERE walk = 'mobile'
GROUP BY bank_id, contact
