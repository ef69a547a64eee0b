-- uses: qr_month_report
SELECT * FROM qr_month_report WHERE NOT qualified
