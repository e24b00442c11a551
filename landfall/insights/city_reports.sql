-- The reports at listed ports that have a city, with that city.
-- uses: plans/reports
SELECT reports.*, trim(upper(city), ' ') AS city, trim(upper(state), ' ') AS state
FROM reports JOIN port_codes ON code = port_code
WHERE port_codes.city IS NOT NULL
