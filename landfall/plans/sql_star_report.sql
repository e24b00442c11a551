-- uses: plans/reports
SELECT year(arrival_date)::INTEGER AS year, quarter(arrival_date)::INTEGER AS quarter, country,
       mode_of_travel, count(DISTINCT immigration_id) AS arrivals,
       count(DISTINCT port_code) AS ports
FROM reports
LEFT JOIN country_codes ON code = country_of_citizenship
WHERE arrival_date IS NOT NULL
GROUP BY 1, 2, 3, 4
