-- uses: identity_clusters, scored_applications
WITH RECURSIVE entrants AS (
    SELECT a.*, c.cluster_id
    FROM scored_applications a
    JOIN loan_tasks t ON t.id = a.task_id
    JOIN identity_clusters c ON c.applicant_id = t.customer_id
), kept AS (
    SELECT * FROM entrants
    QUALIFY row_number() OVER (PARTITION BY bank_id, cluster_id ORDER BY applied_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM kept JOIN entrants e USING (bank_id, cluster_id)
    WHERE e.apply_date - kept.apply_date >= 100
    QUALIFY row_number() OVER (PARTITION BY kept.task_id ORDER BY e.applied_at, e.task_id) = 1
)
SELECT e.task_id, e.manager_id, cluster_id, k.task_id AS blocking_task_id,
       (e.apply_date - k.apply_date)::INT AS gap_days
FROM entrants e JOIN kept k USING (bank_id, cluster_id)
WHERE e.task_id <> k.task_id AND e.apply_date - k.apply_date BETWEEN 0 AND 99
