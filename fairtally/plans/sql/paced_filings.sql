-- First filings that have a creator, with the seconds to that creator's nearest other one.
-- uses: scorable_filings
SELECT *, least(date_diff('second', lag(created_at) OVER timeline, created_at),
                date_diff('second', created_at, lead(created_at) OVER timeline)) AS nearest_gap
FROM scorable_filings
WHERE is_first AND c_user IS NOT NULL
WINDOW timeline AS (PARTITION BY c_user ORDER BY created_at, id)
