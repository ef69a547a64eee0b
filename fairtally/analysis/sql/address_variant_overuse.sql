-- uses: scorable_filings
SELECT c_user,
       translate(regexp_replace(f.address, '[ \t\r\n\x{3000}]', '', 'g'),
                 '０１２３４５６７８９', '0123456789') AS address,
       count(*) AS n_uses, count(DISTINCT f.address) AS n_spellings, count(*) FILTER (address_count <= 8) AS n_escaping
FROM scorable_filings f
WHERE c_user IS NOT NULL AND f.address IS NOT NULL
GROUP BY 1, 2
HAVING n_uses > 8 AND n_escaping > 0
