WITH latest AS (
    SELECT * FROM city_readings
    WHERE year(dt) >= 2000 AND country = 'United States'
    QUALIFY dt = max(dt) OVER (PARTITION BY city)
)
SELECT DISTINCT code AS port_code, port.city AS port_city, dt AS last_measured_date,
       average_temperature, average_temperature_uncertainty
FROM port_codes AS port
JOIN latest ON upper(latest.city) = upper(port.city)
