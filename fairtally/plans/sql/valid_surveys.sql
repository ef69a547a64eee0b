-- uses: survey_details
SELECT * FROM survey_details WHERE finished_at::DATE BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
