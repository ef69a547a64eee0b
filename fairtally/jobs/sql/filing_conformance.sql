-- uses: decoded_text, timed_filings
SELECT filing_id,
       CASE WHEN regexp_full_match(bank_id, '-?[0-9]{1,18}') THEN nullif(bank_id::BIGINT, -9999) END AS bank_key,
       CASE WHEN regexp_full_match(c_user, '-?[0-9]{1,18}') THEN nullif(c_user::BIGINT, -1) END AS creator_key,
       created_at, created_at::DATE AS created_date, d.readable AS phone, address,
       CASE WHEN created_at IS NULL THEN 'bad_time' WHEN creator_key IS NULL THEN 'no_creator' END AS reject_reason
FROM timed_filings f LEFT JOIN decoded_text d ON d.stored = f.phone
