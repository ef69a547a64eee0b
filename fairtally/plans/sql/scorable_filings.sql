-- uses: campaign_filings
SELECT *, count(*) OVER (PARTITION BY c_user, address) AS address_count,
       row_number() OVER (PARTITION BY phone ORDER BY created_at, id) = 1 AS is_first
FROM campaign_filings
WHERE mobile_phone IS NOT NULL
