-- uses: plans/reports
SELECT DISTINCT * EXCLUDE (file_month)
FROM reports
WHERE file_month <= DATE '2016-04-01' OR (year = 2016 AND month = 4)
