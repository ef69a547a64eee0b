-- uses: active_banks, decoded_text, filing_rule_flags
SELECT v.filing_id, bank.name AS bank_name, m.user_name AS manager_name, m.account, f.name AS customer_name,
       v.created_at, coalesce(f.extentive45, '-1') AS season, d.readable AS phone, f.real_address AS address,
       v.spacing_ok, v.is_first, v.season_rejected, v.address_ok, v.created_at::DATE AS created_date, v.is_valid
FROM filing_rule_flags v
JOIN filings f ON f.id = v.filing_id
LEFT JOIN active_banks bank ON bank.id::VARCHAR = f.bank_id
LEFT JOIN managers m ON m.id::VARCHAR = f.c_user
LEFT JOIN decoded_text d ON d.stored = v.phone
WHERE created_date BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
