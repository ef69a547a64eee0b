-- uses: paced_filings
SELECT filing_id, c_user, created_at, phone, address_count
FROM paced_filings
WHERE (nearest_gap <= 180) IS NOT TRUE AND NOT season_rejected AND address IS NOT NULL AND address_count <= 8
