-- uses: plans/reports
SELECT immigration_id, first_day AS arrival_date,
       min(port_code) FILTER (arrival_date = first_day) AS port_code, max(file_month) AS last_file
FROM (SELECT *, min(arrival_date) OVER (PARTITION BY immigration_id) AS first_day FROM reports)
WHERE first_day IS NOT NULL
GROUP BY immigration_id, first_day
HAVING count(departure_date) = 0
