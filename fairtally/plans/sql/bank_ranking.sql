-- uses: manager_ranking
SELECT bank_name, sum(points) AS points, avg(points) AS mean_points,
       rank() OVER (ORDER BY sum(points) / count(*) DESC) AS bank_rank, count(*) AS managers,
       sum(filings)::BIGINT AS filings, sum(applications)::BIGINT AS applications, sum(surveys)::BIGINT AS surveys
FROM manager_ranking
GROUP BY bank_name
