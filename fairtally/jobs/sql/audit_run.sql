-- uses: application_audit, filing_audit, survey_audit
WITH records (audit, record_id, bank_name, valid) AS (
    SELECT 'filing_audit', filing_id, bank_name, is_valid FROM filing_audit
    UNION ALL SELECT 'application_audit', task_id, bank_name, cooldown_kept FROM application_audit
    UNION ALL SELECT 'survey_audit', task_id, bank_name, is_valid FROM survey_audit
)
SELECT unnest([audit, audit || CASE WHEN valid THEN '_valid' ELSE '_invalid' END]) AS report, record_id, bank_name,
       DATE '2019-12-22' AS period_end
FROM records
