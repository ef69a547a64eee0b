-- uses: credits
SELECT day, manager_id, bank_id, bank_name, account, manager_name, sum(points) AS points,
       count(*) FILTER (activity = 'filing') AS filings,
       count(*) FILTER (activity = 'channel') AS channels,
       count(*) FILTER (activity = 'referral') AS referrals,
       count(*) FILTER (activity = 'application') AS applications,
       count(*) FILTER (activity = 'survey') AS surveys
FROM credits
WHERE day BETWEEN DATE '2019-11-01' AND DATE '2019-11-30'
GROUP BY ALL
