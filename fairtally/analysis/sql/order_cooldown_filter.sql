WITH RECURSIVE dated AS (
    SELECT o_orderkey, o_custkey, date_trunc('second', o_orderdate) AS ordered_at, o_orderdate::DATE AS order_date
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), kept AS (
    SELECT *, NULL::INT AS gap_days FROM dated
    QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY ordered_at, o_orderkey) = 1
    UNION ALL
    SELECT d.*, (d.order_date - kept.order_date)::INT FROM kept JOIN dated d USING (o_custkey)
    WHERE d.order_date - kept.order_date >= 100
    QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY d.ordered_at, d.o_orderkey) = 1
)
SELECT k.o_orderkey, o_custkey, k.order_date, k.gap_days, count(*) - 1 AS n_blocked
FROM kept k JOIN dated d USING (o_custkey)
WHERE d.order_date - k.order_date BETWEEN 0 AND 99
GROUP BY ALL
