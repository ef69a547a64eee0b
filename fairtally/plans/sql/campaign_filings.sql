-- uses: timed_filings
SELECT *,
       coalesce(extentive45, '-1') IN ('-1', '0', '1,2,3,4,5,6,7,8,9,10,11,12', '0,1,2,3,4,5,6,7,8,9,10,11,12')
           AS season_rejected
FROM timed_filings
WHERE data_source = '0' AND c_user IS DISTINCT FROM '-1' AND created_at >= DATE '2019-09-20'
