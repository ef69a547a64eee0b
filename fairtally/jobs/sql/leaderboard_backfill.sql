-- uses: weekly_manager_rankings
SELECT * FROM weekly_manager_rankings
