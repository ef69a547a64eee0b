-- uses: filing_details
SELECT * FROM filing_details WHERE created_at::DATE BETWEEN DATE '2019-12-16' AND DATE '2019-12-22'
