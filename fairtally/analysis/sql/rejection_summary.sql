-- uses: application_cooldown_flags, filing_rule_flags, survey_rule_flags
WITH records (activity, day, rules, failed) AS (
    SELECT 'filing', created_at::DATE, ['first', 'spacing', 'season', 'address'],
           [NOT is_first, spacing_ok IS FALSE, season_rejected, NOT address_ok]
    FROM filing_rule_flags
    UNION ALL
    SELECT 'application', apply_date, ['mobile_cooldown', 'id_card_cooldown'], [NOT mobile_kept, NOT id_card_kept]
    FROM application_cooldown_flags
    UNION ALL
    SELECT 'survey', finished_at::DATE, ['mobile_cooldown', 'id_card_cooldown', 'duration', 'completion'],
           [NOT mobile_kept, NOT id_card_kept, duration_ok IS NOT TRUE, completion_ok IS NOT TRUE]
    FROM survey_rule_flags
), checks AS (
    SELECT activity, date_trunc('week', day)::DATE + 6 AS period_end, unnest(rules) AS rule, unnest(failed) AS fails,
           list_sum(failed::INT[]) AS n_failures
    FROM records
)
SELECT activity, period_end, rule, count(*) AS n_audited, count(*) FILTER (n_failures = 0) AS n_valid,
       count(*) FILTER (fails) AS n_failed, count(*) FILTER (fails AND n_failures = 1) AS n_failed_only
FROM checks
GROUP BY ALL
