-- Each question that a task's questionnaire requires: whether it is exempt, and how it was answered.
WITH listings AS (
    SELECT t.id AS task_id, t.research_apply_id, version_id, q.xy_id,
           EXISTS (FROM exemptions e WHERE e.task_id = t.id AND (e.xy_id = q.xy_id OR e.group_id = q.g_id)) AS lifted
    FROM loan_tasks t JOIN survey_questions q USING (version_id)
    WHERE t.research_apply_id IS NOT NULL AND t.research_apply_time >= DATE '2019-09-20'
      AND q.xy_id IS NOT NULL AND q.g_id IS NOT NULL AND q.enable = 1 AND q.statement_type = 0
      AND q.is_required AND q.is_entry AND q.group_enable
), questions AS (
    SELECT task_id, research_apply_id, version_id, xy_id, bool_and(lifted) AS exempt FROM listings GROUP BY ALL
)
SELECT *,
       EXISTS (FROM survey_answers WHERE research_id = research_apply_id AND r_id = xy_id) AS has_plain,
       EXISTS (FROM photo_answers WHERE research_id = research_apply_id AND question_id = xy_id) AS has_photo
FROM questions
