-- uses: plans/reports
SELECT port_code, arrival_date, count(DISTINCT immigration_id) AS arrivals, count(*) AS reports,
       max(file_month) AS last_file
FROM reports
WHERE port_code IS NOT NULL AND arrival_date IS NOT NULL
GROUP BY ALL
