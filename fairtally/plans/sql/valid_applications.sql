-- uses: application_details
SELECT * FROM application_details WHERE apply_date BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
