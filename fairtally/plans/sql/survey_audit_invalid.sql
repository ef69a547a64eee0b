-- uses: survey_audit
SELECT * FROM survey_audit WHERE is_valid IS NOT TRUE
