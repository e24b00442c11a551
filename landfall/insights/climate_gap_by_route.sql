-- uses: plans/reports, insights/port_monthly_climate
WITH routes AS (
    SELECT code AS country_code, upper(country) AS name, port_code, month,
           count(DISTINCT immigration_id) AS arrivals
    FROM reports JOIN country_codes ON code = country_of_citizenship
    WHERE month BETWEEN 1 AND 12 AND port_code IN (SELECT code FROM port_codes)
    GROUP BY ALL
),
at_home AS (
    SELECT upper(country) AS name, month(dt) AS month, avg(average_temperature) AS home_temperature
    FROM (SELECT DISTINCT * FROM country_readings)
    WHERE year(dt) >= 2000 AND isfinite(average_temperature)
    GROUP BY ALL
)
SELECT country_code, port_code, routes.month, routes.arrivals, home_temperature,
       mean_temperature AS port_temperature
FROM routes
LEFT JOIN at_home USING (name, month)
LEFT JOIN port_monthly_climate USING (port_code, month)
