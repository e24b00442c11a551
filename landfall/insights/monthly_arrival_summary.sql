-- uses: plans/reports
SELECT year, month, port_code, country_of_citizenship, visa_type, mode_of_travel,
       count(DISTINCT immigration_id) AS arrivals,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival
FROM reports
GROUP BY ALL
