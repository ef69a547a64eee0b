-- uses: daily_scores, manager_ranking, valid_applications, valid_filings, valid_surveys
WITH counts (bank_name, activity, scored, ranked, detail) AS (
    SELECT bank_name, unnest(['filing', 'application', 'survey']), unnest([filings, applications, surveys]), 0, 0
    FROM daily_scores
    UNION ALL
    SELECT bank_name, unnest(['filing', 'application', 'survey']), 0, unnest([filings, applications, surveys]), 0
    FROM manager_ranking
    UNION ALL SELECT bank_name, 'filing', 0, 0, 1 FROM valid_filings
    UNION ALL SELECT bank_name, 'application', 0, 0, 1 FROM valid_applications
    UNION ALL SELECT bank_name, 'survey', 0, 0, 1 FROM valid_surveys
)
SELECT bank_name, activity, sum(scored)::BIGINT AS n_scored, sum(ranked)::BIGINT AS n_ranked,
       sum(detail)::BIGINT AS n_detail, n_detail - n_scored AS detail_gap, n_ranked - n_scored AS roster_gap
FROM counts
GROUP BY bank_name, activity
HAVING n_scored + n_ranked + n_detail > 0
