-- uses: daily_scores
WITH earners AS (
    SELECT manager_id, bank_name, account, sum(points) AS points FROM daily_scores GROUP BY ALL
), matched AS (
    SELECT *, (SELECT count(*) FROM roster r WHERE r.bank_name = e.bank_name AND r.account = e.account) AS n_matches,
           (SELECT count(*) FROM roster r WHERE r.manager_id = e.manager_id::VARCHAR) AS n_id_matches
    FROM earners e
)
SELECT *, CASE WHEN n_matches >= 2 THEN 'listed_twice' WHEN n_id_matches > 0 THEN 'mistyped' ELSE 'not_enrolled' END
          AS problem
FROM matched WHERE n_matches <> 1
