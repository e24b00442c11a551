WITH latest AS (
    SELECT * FROM country_readings
    WHERE year(dt) >= 2000 AND average_temperature IS NOT NULL
    QUALIFY dt = max(dt) OVER (PARTITION BY country)
)
SELECT DISTINCT code AS country_code, listed.country, dt AS last_measured_date,
       average_temperature, average_temperature_uncertainty
FROM country_codes AS listed
LEFT JOIN latest ON upper(latest.country) = upper(listed.country)
