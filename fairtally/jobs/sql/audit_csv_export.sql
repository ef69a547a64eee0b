-- uses: filing_audit
SELECT filing_id, bank_name, is_valid, manager_name, account, customer_name, created_at, season, phone, address,
       spacing_ok
FROM filing_audit
