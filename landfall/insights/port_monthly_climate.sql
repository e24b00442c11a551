-- uses: plans/reports
WITH normals AS (
    SELECT code AS port_code, month(dt)::INTEGER AS month, port.city AS port_city,
           count(*) AS readings, avg(average_temperature) AS mean_temperature,
           min(average_temperature) AS min_temperature, max(average_temperature) AS max_temperature
    FROM port_codes AS port
    JOIN (SELECT DISTINCT * FROM city_readings) AS reading ON upper(reading.city) = upper(port.city)
    WHERE year(dt) >= 2000 AND country = 'United States' AND isfinite(average_temperature)
    GROUP BY ALL
),
counts AS (SELECT port_code, month, count(DISTINCT immigration_id) AS n FROM reports GROUP BY ALL)
SELECT normals.*, coalesce(n, 0) AS arrivals FROM normals LEFT JOIN counts USING (port_code, month)
