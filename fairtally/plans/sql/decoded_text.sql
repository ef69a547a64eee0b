-- Every stored contact, decoded from Base64 (plain) and read as a phone that may be plain already (readable).
WITH stored AS (
    SELECT id_card AS stored FROM applicants
    UNION SELECT mobile FROM applicants
    UNION SELECT coalesce(extentive52, mobile_phone) FROM filings
), packed AS (
    SELECT stored, regexp_replace(stored, '[ \t\r\n]', '', 'g') AS packed FROM stored WHERE stored IS NOT NULL
)
SELECT stored,
       CASE WHEN regexp_full_match(packed, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN try(decode(from_base64(packed))) END AS plain,
       CASE WHEN starts_with(stored, '1') THEN stored ELSE plain END AS readable
FROM packed
