WITH tasks AS (
    SELECT t.bank_id, applicant.id_card, t.research_status, t.rec_amount, t.m_state = 5 AS admitted,
           t.loan_apply_time::DATE AS day,
           CASE WHEN day < DATE '2019-09-20' THEN 'before' WHEN day <= DATE '2019-12-28' THEN 'during' ELSE 'after' END
           AS phase
    FROM loan_tasks t
    JOIN banks bank ON bank.id = t.bank_id AND contains(bank.name, '村镇银行')
    JOIN applicants applicant ON applicant.id = t.customer_id AND NOT contains(applicant.name, '测试')
    WHERE t.loan_apply_time >= DATE '2019-09-01' AND t.bank_id <> -9999
), marked AS (
    SELECT *, day = min(day) FILTER (admitted) OVER (PARTITION BY bank_id, id_card) AS on_first_day FROM tasks
), phases AS (
    SELECT bank_id, phase, count(*) AS n_applied, count(*) FILTER (admitted) AS n_admitted,
           count(*) FILTER (admitted AND research_status = 4) AS n_completed,
           count(*) FILTER (admitted AND research_status = 5) AS n_declined,
           coalesce(sum(rec_amount) FILTER (admitted AND research_status = 4 AND isfinite(rec_amount)), 0)
           AS completed_amount,
           count(DISTINCT id_card) FILTER (on_first_day) AS n_new_customers,
           n_admitted / CASE phase WHEN 'before' THEN 19 WHEN 'during' THEN 100
                                   ELSE (SELECT max(day) FROM tasks) - DATE '2019-12-28' END AS admitted_per_day
    FROM marked
    GROUP BY bank_id, phase
)
SELECT p.*, p.admitted_per_day / nullif(usual.admitted_per_day, 0) AS lift
FROM phases p LEFT JOIN phases usual ON usual.bank_id = p.bank_id AND usual.phase = 'before'
