-- uses: manager_ranking
SELECT manager_name, account, points, filings, applications, surveys FROM manager_ranking
