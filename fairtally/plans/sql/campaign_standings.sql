-- uses: all_daily_scores
WITH counted AS (
    SELECT *, DATE '2019-09-22' + 7 * unnest(range(15))::INT AS period_end
    FROM all_daily_scores WHERE day <= DATE '2019-12-28'
), weeks AS (
    SELECT period_end, manager_id, bank_id, coalesce(sum(points) FILTER (day > period_end - 7), 0) AS week_points,
           sum(points) AS total_points,
           rank() OVER (PARTITION BY period_end ORDER BY sum(points) DESC) AS overall_rank,
           rank() OVER (PARTITION BY period_end, bank_id ORDER BY sum(points) DESC) AS rank_in_bank
    FROM counted WHERE day <= period_end
    GROUP BY period_end, manager_id, bank_id
)
SELECT *, lag(overall_rank) OVER (PARTITION BY manager_id ORDER BY period_end) - overall_rank AS places_gained
FROM weeks
