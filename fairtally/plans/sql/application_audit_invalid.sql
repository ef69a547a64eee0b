-- uses: application_audit
SELECT * FROM application_audit WHERE cooldown_kept IS NOT TRUE
