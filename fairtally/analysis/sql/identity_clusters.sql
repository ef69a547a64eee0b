WITH RECURSIVE links AS (
    SELECT a.id AS one, b.id AS other FROM applicants a JOIN applicants b USING (bank_id, mobile)
    UNION SELECT a.id, b.id FROM applicants a JOIN applicants b USING (bank_id, id_card)
), reached (applicant_id, origin) AS (
    SELECT id, id FROM applicants WHERE id NOT IN (SELECT one FROM links WHERE other < one)
    UNION SELECT other, origin FROM reached JOIN links ON one = applicant_id AND other > origin
)
SELECT applicant_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY applicant_id
