-- uses: campaign_filings
WITH audited AS (
    SELECT *, row_number() OVER (PARTITION BY phone ORDER BY created_at, id) = 1 AS is_first,
           c_user IS NOT NULL AND address IS NOT NULL AND count(*) OVER (PARTITION BY c_user, address) <= 8
               AS address_ok
    FROM campaign_filings WHERE bank_id IS NOT NULL
)
SELECT filing_id, c_user, created_at, phone, is_first,
       CASE WHEN is_first AND c_user IS NOT NULL THEN count(*) OVER nearby = 1 END AS spacing_ok,
       season_rejected, address_ok, (spacing_ok AND address_ok AND NOT season_rejected) IS TRUE AS is_valid
FROM audited
WINDOW nearby AS (PARTITION BY c_user, is_first ORDER BY created_at
                  RANGE BETWEEN INTERVAL 180 SECONDS PRECEDING AND INTERVAL 180 SECONDS FOLLOWING)
