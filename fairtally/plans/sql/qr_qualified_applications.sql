-- uses: qr_month_applications
SELECT * FROM qr_month_applications WHERE qualified
