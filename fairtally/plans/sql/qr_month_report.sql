-- uses: active_banks, scored_applications
WITH raw AS (
    SELECT bank.name AS bank_name, m.user_name AS manager_name, m.account, code.id AS qr_id, code.name AS qr_name,
           CASE code.label WHEN 4 THEN '渠道' ELSE '老客户' END AS qr_label,
           year(t.loan_apply_time)::INT AS apply_year, month(t.loan_apply_time)::INT AS apply_month,
           count(*) AS n_applications
    FROM loan_tasks t
    JOIN active_banks bank ON bank.id = t.bank_id
    JOIN qr_codes code ON code.id = t.qrcode AND code.label IN (4, 5) AND code.c_time >= DATE '2019-09-20'
    JOIN managers m ON m.id = code.user_id AND m.user_name IS NOT NULL AND m.account IS NOT NULL
    WHERE t.m_state = 5 AND t.loan_apply_time >= DATE '2019-09-20'
    GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(DISTINCT t.loan_apply_id) FROM scored_applications a JOIN loan_tasks t ON t.id = a.task_id
               WHERE a.qr_id = raw.qr_id AND year(apply_date) = apply_year AND month(apply_date) = apply_month
              ) AS n_valid
    FROM raw
)
SELECT *, n_valid >= CASE qr_label WHEN '渠道' THEN 2 ELSE 3 END AS qualified FROM counted
