-- uses: filing_audit
SELECT * FROM filing_audit WHERE is_valid IS NOT TRUE
