-- uses: scorable_filings
SELECT phone, filing_id, c_user, created_at, count(*) OVER same_phone AS n_filings,
       count(DISTINCT c_user) OVER same_phone AS n_creators, max(created_at) OVER same_phone AS last_filed_at
FROM scorable_filings
WINDOW same_phone AS (PARTITION BY phone)
QUALIFY is_first
