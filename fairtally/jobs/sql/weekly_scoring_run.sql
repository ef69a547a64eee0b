-- uses: bank_ranking, daily_scores, manager_ranking, valid_applications, valid_filings, valid_surveys
WITH lines (report, bank_name, points) AS (
    SELECT 'daily_scores', bank_name, points FROM daily_scores
    UNION ALL SELECT 'manager_ranking', bank_name, points FROM manager_ranking
    UNION ALL SELECT 'manager_summary', NULL, points FROM manager_ranking
    UNION ALL SELECT 'bank_ranking', bank_name, points FROM bank_ranking
    UNION ALL SELECT 'valid_filings', bank_name, NULL FROM valid_filings
    UNION ALL SELECT 'valid_applications', bank_name, NULL FROM valid_applications
    UNION ALL SELECT 'valid_surveys', bank_name, NULL FROM valid_surveys
)
SELECT report, bank_name, DATE '2019-12-22' AS period_end, count(*) AS n_rows, sum(points) AS points
FROM lines
GROUP BY report, bank_name
