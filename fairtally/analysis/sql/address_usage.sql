-- uses: scorable_filings
SELECT c_user, address, count(*) AS n_uses, count(*) > 8 AS over_cap,
       min(created_at) AS first_used_at, max(created_at) AS last_used_at,
       list(id ORDER BY created_at, id)[9] AS ninth_filing_id, list(created_at ORDER BY created_at, id)[9] AS capped_at
FROM scorable_filings
WHERE c_user IS NOT NULL AND address IS NOT NULL
GROUP BY c_user, address
