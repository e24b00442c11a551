WITH candidates AS (
    SELECT 'any' AS basis, * FROM city_readings
    UNION
    SELECT 'measured', * FROM city_readings WHERE average_temperature IS NOT NULL
)
SELECT basis, country, city, dt, average_temperature, average_temperature_uncertainty
FROM candidates
WHERE country IS NOT NULL AND city IS NOT NULL
QUALIFY dt = max(dt) OVER (PARTITION BY basis, country, city)
