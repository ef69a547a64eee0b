-- uses: scored_applications
WITH flows AS (
    SELECT t.user_id AS from_manager_id, a.manager_id AS to_manager_id, count(*) AS n_applications,
           count(DISTINCT a.qr_id) AS n_codes, 3 * count(*)::DOUBLE AS points
    FROM scored_applications a JOIN loan_tasks t ON t.id = a.task_id AND t.user_id <> a.manager_id
    GROUP BY ALL
)
SELECT f.*, f.points - coalesce(back.points, 0) AS net_points
FROM flows f LEFT JOIN flows back ON back.from_manager_id = f.to_manager_id AND back.to_manager_id = f.from_manager_id
