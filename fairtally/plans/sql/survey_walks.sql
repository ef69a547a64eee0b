-- Each survey's verdict in the phone walk and in the ID card walk, with the last survey kept before it.
-- uses: rated_surveys
WITH RECURSIVE entrants AS (
    UNPIVOT (FROM rated_surveys WHERE mobile IS NOT NULL) ON mobile, id_card INTO NAME walk VALUE contact
), kept AS (
    SELECT * FROM entrants
    QUALIFY row_number() OVER (PARTITION BY walk, bank_id, contact ORDER BY finished_at, task_id) = 1
    UNION ALL
    SELECT e.* FROM kept JOIN entrants e USING (walk, bank_id, contact)
    WHERE e.finished_at >= kept.finished_at + INTERVAL 100 DAYS
    QUALIFY row_number() OVER (PARTITION BY walk, kept.task_id ORDER BY e.finished_at, e.task_id) = 1
)
SELECT e.*, bool_or(k.task_id = e.task_id) AS kept,
       arg_max(k.task_id, k.finished_at) FILTER ((k.finished_at, k.task_id) < (e.finished_at, e.task_id)) AS previous_id
FROM entrants e JOIN kept k USING (walk, bank_id, contact)
GROUP BY ALL
