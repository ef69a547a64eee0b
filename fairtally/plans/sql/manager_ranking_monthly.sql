-- uses: daily_scores_monthly
WITH totals AS (
    SELECT bank_name, manager_name, account, sum(points) AS points,
           sum(filings) AS filings, sum(applications) AS applications, sum(surveys) AS surveys
    FROM daily_scores_monthly GROUP BY ALL
)
SELECT bank_name, roster.manager_name, account, coalesce(t.points, 0) AS points,
       rank() OVER (ORDER BY coalesce(t.points, 0) DESC) AS overall_rank,
       rank() OVER (PARTITION BY bank_name ORDER BY coalesce(t.points, 0) DESC) AS rank_in_bank,
       coalesce(filings, 0)::BIGINT AS filings, coalesce(applications, 0)::BIGINT AS applications,
       coalesce(surveys, 0)::BIGINT AS surveys
FROM roster LEFT JOIN totals t USING (bank_name, account)
