-- The manager ranking of each of the contest's fifteen weeks.
-- uses: all_daily_scores
WITH totals AS (
    SELECT date_trunc('week', day)::DATE + 6 AS period_end, bank_name, manager_name, account, sum(points) AS points,
           sum(filings) AS filings, sum(applications) AS applications, sum(surveys) AS surveys
    FROM all_daily_scores GROUP BY ALL
), listed AS (
    SELECT *, DATE '2019-09-22' + 7 * unnest(range(15))::INT AS period_end FROM roster
)
SELECT period_end, bank_name, listed.manager_name, account, coalesce(t.points, 0) AS points,
       rank() OVER (PARTITION BY period_end ORDER BY coalesce(t.points, 0) DESC) AS overall_rank,
       rank() OVER (PARTITION BY period_end, bank_name ORDER BY coalesce(t.points, 0) DESC) AS rank_in_bank,
       coalesce(filings, 0)::BIGINT AS filings, coalesce(applications, 0)::BIGINT AS applications,
       coalesce(surveys, 0)::BIGINT AS surveys
FROM listed LEFT JOIN totals t USING (period_end, bank_name, account)
