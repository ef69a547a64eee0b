-- uses: credits
SELECT activity, record_id, manager_id, bank_id, day, points,
       sum(points) OVER (PARTITION BY manager_id ORDER BY day, activity, record_id) AS balance
FROM credits
