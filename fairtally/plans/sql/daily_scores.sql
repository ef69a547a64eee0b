-- uses: all_daily_scores
SELECT * FROM all_daily_scores WHERE day BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
