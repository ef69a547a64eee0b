-- uses: application_cooldown_flags, filing_rule_flags, survey_rule_flags
-- uses: scored_applications, scored_filings, scored_surveys
WITH audit (activity, record_id, day, valid) AS (
    SELECT 'filing', filing_id, created_at::DATE, is_valid FROM filing_rule_flags
    UNION ALL SELECT 'application', task_id, apply_date, cooldown_kept FROM application_cooldown_flags
    UNION ALL SELECT 'survey', task_id, finished_at::DATE, is_valid FROM survey_rule_flags
), scoring (activity, record_id, day) AS (
    SELECT 'filing', filing_id, created_at::DATE FROM scored_filings
    UNION ALL SELECT 'application', task_id, apply_date FROM scored_applications
    UNION ALL SELECT 'survey', task_id, finished_at::DATE FROM scored_surveys
)
SELECT activity, record_id, day, 'valid' AS audit_verdict, false AS scored
FROM audit ANTI JOIN scoring USING (activity, record_id) WHERE valid
UNION ALL
SELECT activity, record_id, scoring.day, CASE WHEN valid IS NULL THEN 'absent' ELSE 'invalid' END, true
FROM scoring LEFT JOIN audit USING (activity, record_id) WHERE valid IS NOT TRUE
