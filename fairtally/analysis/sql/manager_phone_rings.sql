-- uses: scorable_filings
WITH RECURSIVE filed AS (
    SELECT phone, c_user FROM scorable_filings WHERE c_user IS NOT NULL
    GROUP BY phone, c_user QUALIFY count(*) OVER (PARTITION BY phone) <= 5
), partners AS (
    SELECT a.c_user AS one, b.c_user AS other FROM filed a JOIN filed b ON a.phone = b.phone AND a.c_user <> b.c_user
    GROUP BY ALL HAVING count(*) >= 3
), reached (c_user, origin) AS (
    SELECT one, one FROM partners
    UNION SELECT other, origin FROM reached JOIN partners ON one = c_user
)
SELECT c_user, min(origin) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM partners WHERE one = c_user) AS n_partners
FROM reached
GROUP BY c_user
