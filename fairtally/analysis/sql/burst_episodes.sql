-- uses: paced_filings
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY c_user ORDER BY created_at, id) + INTERVAL 180 SECONDS
              AS opens
    FROM paced_filings WHERE nearest_gap <= 180
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY c_user ORDER BY created_at, id) AS episode FROM marked
)
SELECT c_user, first(id ORDER BY created_at, id) AS first_filing_id, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS n_filings
FROM numbered
GROUP BY c_user, episode
