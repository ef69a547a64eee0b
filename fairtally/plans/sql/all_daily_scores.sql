-- Daily scores without milestones, for every day since the campaign began.
-- uses: credits
SELECT day, manager_id, bank_id, bank_name, account, manager_name, sum(points) AS points,
       count(*) FILTER (activity = 'filing') AS filings,
       count(*) FILTER (activity = 'application') AS applications,
       count(*) FILTER (activity = 'survey') AS surveys
FROM credits
WHERE activity IN ('filing', 'application', 'survey')
GROUP BY ALL
