-- uses: scored_filings, scorable_filings
WITH placed AS (
    SELECT id, c_user, real_address, radians(longitude) AS east, radians(latitude) AS north
    FROM filings SEMI JOIN scorable_filings USING (id)
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND (longitude <> 0 OR latitude <> 0)
), nearby AS (
    SELECT a.id AS filing_id, count(*) AS n_nearby, count(DISTINCT b.real_address) AS n_addresses
    FROM placed a JOIN placed b USING (c_user)
    WHERE sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
          <= sin(20 / 6371000 / 2) ^ 2
    GROUP BY a.id
)
SELECT filing_id, c_user, n_nearby, n_addresses, n_nearby > 8 AS over_cap
FROM scored_filings LEFT JOIN nearby USING (filing_id)
