-- uses: weekly_manager_rankings
SELECT * EXCLUDE (period_end) FROM weekly_manager_rankings WHERE period_end = DATE '2019-12-22'
