-- uses: plans/reports
SELECT DISTINCT * FROM reports WHERE immigration_id = 5748881
