-- uses: plans/reports
SELECT DISTINCT * EXCLUDE (file_month) FROM reports
