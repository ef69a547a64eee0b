-- uses: paced_filings, scored_filings
WITH settings AS (
    SELECT burst_seconds, unnest([4, 8, 16]) AS max_address_uses FROM unnest([60, 120, 180, 240, 300]) t(burst_seconds)
), creators AS (
    SELECT burst_seconds, max_address_uses, f.c_user,
           count(address) FILTER ((nearest_gap <= burst_seconds) IS NOT TRUE AND NOT season_rejected
                                  AND f.address_count <= max_address_uses) AS n,
           count(today.filing_id) AS n_today
    FROM settings LEFT JOIN paced_filings f ON true LEFT JOIN scored_filings today USING (filing_id)
    GROUP BY ALL
)
SELECT burst_seconds, max_address_uses, sum(n)::BIGINT AS n_scored, count(*) FILTER (n > 0) AS n_creators,
       count(*) FILTER (n <> n_today) AS n_creators_changed
FROM creators
GROUP BY ALL
