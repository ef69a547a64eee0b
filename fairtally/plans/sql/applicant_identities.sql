SELECT bank_id, id_card, mobile, min(name) AS customer_name, count(DISTINCT name) AS n_names,
       count(*) AS n_records, min(id) AS first_applicant_id
FROM applicants
WHERE bank_id IS NOT NULL
GROUP BY ALL
