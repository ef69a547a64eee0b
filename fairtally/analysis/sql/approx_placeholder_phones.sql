WITH phones (source, phone) AS (
    SELECT 'filing', coalesce(extentive52, mobile_phone) FROM filings
    UNION ALL SELECT 'application', a.mobile FROM loan_tasks t JOIN applicants a ON a.id = t.customer_id
)
SELECT source, phone, count(*) AS n_estimated, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS n_total
FROM phones
WHERE phone IS NOT NULL
GROUP BY source, phone
QUALIFY 200 * n_estimated >= n_total
