-- uses: plans/all_reports
SELECT file_month, mode_of_travel, visa_type, count(*) AS reports,
       count(*) - count(cicid) AS without_id, count(departure_date) AS with_departure,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM all_reports
GROUP BY ALL
