-- uses: plans/reports
SELECT arrival_date, count(DISTINCT immigration_id) AS arrivals, count(DISTINCT port_code) AS ports,
       count(DISTINCT immigration_id) FILTER (departure_date IS NOT NULL) AS departures_known
FROM reports
WHERE arrival_date IS NOT NULL
GROUP BY arrival_date
