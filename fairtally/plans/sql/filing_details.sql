-- The valid filings of all periods.
-- uses: decoded_text, scored_filings
SELECT s.filing_id, bank.name AS bank_name, m.user_name AS manager_name, m.account, f.name AS customer_name,
       s.created_at, f.extentive45 AS season, d.readable AS phone, f.real_address AS address, s.address_count
FROM scored_filings s
JOIN filings f ON f.id = s.filing_id AND f.name IS NOT NULL
JOIN banks bank ON bank.id::VARCHAR = f.bank_id AND contains(bank.name, '村镇银行')
JOIN managers m ON m.id::VARCHAR = f.c_user AND m.user_name IS NOT NULL AND m.account IS NOT NULL
LEFT JOIN decoded_text d ON d.stored = s.phone
