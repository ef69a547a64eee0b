-- uses: rated_surveys
WITH RECURSIVE by_phone AS (
    SELECT * FROM rated_surveys WHERE mobile IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bank_id, mobile ORDER BY finished_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM by_phone kept JOIN rated_surveys e USING (bank_id, mobile)
    WHERE e.finished_at >= kept.finished_at + INTERVAL 100 DAYS
    QUALIFY row_number() OVER (PARTITION BY kept.task_id ORDER BY e.finished_at, e.task_id) = 1
), by_card AS (
    SELECT * FROM by_phone WHERE id_card IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bank_id, id_card ORDER BY finished_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM by_card kept JOIN by_phone e USING (bank_id, id_card)
    WHERE e.finished_at >= kept.finished_at + INTERVAL 100 DAYS
    QUALIFY row_number() OVER (PARTITION BY kept.task_id ORDER BY e.finished_at, e.task_id) = 1
)
SELECT task_id, bank_id, lead_id, finished_at, duration_seconds, finish_rate
FROM by_card WHERE duration_seconds > 300 AND finish_rate > 0.95
