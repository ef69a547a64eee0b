-- uses: decoded_text, scored_filings
SELECT filing_id, readable AS phone, c_user, first_value(filing_id) OVER spellings AS first_filing_id,
       first_value(c_user) OVER spellings AS first_c_user, c_user = first_c_user AS same_creator
FROM scored_filings s JOIN decoded_text d ON d.stored = s.phone
WHERE readable <> ''
WINDOW spellings AS (PARTITION BY readable ORDER BY created_at, filing_id)
QUALIFY row_number() OVER spellings > 1
