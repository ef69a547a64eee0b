-- uses: application_details, filing_details, survey_details
-- uses: daily_scores_monthly, manager_ranking_monthly, qr_month_applications, qr_month_report
WITH lines (report, bank_name, points) AS (
    SELECT 'daily_scores_monthly', bank_name, points FROM daily_scores_monthly
    UNION ALL SELECT 'manager_ranking', bank_name, points FROM manager_ranking_monthly
    UNION ALL SELECT 'manager_summary', NULL, points FROM manager_ranking_monthly
    UNION ALL SELECT 'bank_ranking', bank_name, sum(points) FROM manager_ranking_monthly GROUP BY bank_name
    UNION ALL SELECT 'valid_filings', bank_name, NULL FROM filing_details
              WHERE strftime(created_at, '%Y-%m') = '2019-11'
    UNION ALL SELECT 'valid_applications', bank_name, NULL FROM application_details
              WHERE strftime(apply_date, '%Y-%m') = '2019-11'
    UNION ALL SELECT 'valid_surveys', bank_name, NULL FROM survey_details
              WHERE strftime(finished_at, '%Y-%m') = '2019-11'
    UNION ALL SELECT if(qualified, 'qr_month_qualified', 'qr_month_unqualified'), bank_name, NULL FROM qr_month_report
    UNION ALL SELECT if(qualified, 'qr_qualified_applications', 'qr_unqualified_applications'), bank_name, NULL
              FROM qr_month_applications
)
SELECT report, bank_name, DATE '2019-11-30' AS period_end, count(*) AS n_rows, sum(points) AS points
FROM lines
GROUP BY report, bank_name
