-- Scores every week again from only the filings that existed when it ended.
-- uses: address_usage, paced_filings, scorable_filings, scored_filings
WITH sundays AS (
    SELECT DISTINCT date_trunc('week', created_at)::DATE + 6 AS period_end FROM scorable_filings
), known AS (
    SELECT period_end, filing_id, c_user, created_at, address, season_rejected,
           count(*) OVER (PARTITION BY period_end, c_user, address) AS uses
    FROM scorable_filings JOIN sundays ON created_at::DATE <= period_end
    QUALIFY row_number() OVER (PARTITION BY period_end, phone ORDER BY created_at, id) = 1
), reported AS (
    SELECT * FROM known WHERE c_user IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY period_end, c_user ORDER BY created_at
                           RANGE BETWEEN INTERVAL 180 SECONDS PRECEDING AND INTERVAL 180 SECONDS FOLLOWING) = 1
        AND created_at::DATE > period_end - 7 AND NOT season_rejected AND address IS NOT NULL AND uses <= 8
)
SELECT r.filing_id, r.c_user, r.created_at, r.period_end,
       CASE WHEN later.id IS NULL THEN 'address' ELSE 'burst' END AS reason,
       coalesce(later.id, u.ninth_filing_id) AS revoked_by, coalesce(later.created_at, u.capped_at) AS revoked_at
FROM reported r
JOIN address_usage u USING (c_user, address)
LEFT JOIN paced_filings later ON later.c_user = r.c_user AND later.created_at > r.created_at
                             AND later.created_at <= r.created_at + INTERVAL 180 SECONDS
WHERE r.filing_id NOT IN (SELECT filing_id FROM scored_filings)
QUALIFY row_number() OVER (PARTITION BY r.filing_id ORDER BY later.created_at, later.id) = 1
