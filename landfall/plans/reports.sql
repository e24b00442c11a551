-- The converted reports that have an id.
-- uses: plans/all_reports
SELECT immigration_id, year, month, country_of_citizenship, port_code, mode_of_travel, visa_type,
       birth_year, arrival_airline, arrival_flightnumber, arrival_date, departure_date, file_month
FROM all_reports
WHERE cicid IS NOT NULL
