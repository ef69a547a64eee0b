-- All filings with their creation time read strictly and their preferred phone.
SELECT *, id AS filing_id, coalesce(extentive52, mobile_phone) AS phone,
       nullif(nullif(real_address, 'null'), 'undefined') AS address,
       CASE WHEN strftime(try_strptime(c_date[:19], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = c_date[:19]
             AND c_date >= '0001'
            THEN try_strptime(c_date[:19], '%Y-%m-%d %H:%M:%S') END AS created_at
FROM filings
