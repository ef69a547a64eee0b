-- uses: rated_surveys
SELECT lead_id, date_trunc('month', finished_at)::DATE AS month, count(*) AS n_surveys,
       count(*) FILTER (duration_seconds <= 300) AS n_too_short,
       count(*) FILTER (finish_rate <= 0.95) AS n_incomplete,
       count(*) FILTER (finish_rate IS NULL) AS n_unrated,
       count(*) FILTER (duration_seconds > 300 AND finish_rate > 0.95) AS n_passed,
       median(duration_seconds) / 60 AS median_minutes, avg(finish_rate) AS mean_finish_rate
FROM rated_surveys
WHERE lead_id IS NOT NULL
GROUP BY ALL
