-- One stay per id and port.
-- uses: plans/reports
SELECT port_code, immigration_id, min(arrival_date) AS first_day, max(departure_date) AS last_day
FROM reports
WHERE port_code IS NOT NULL
GROUP BY ALL
