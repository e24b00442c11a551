-- uses: plans/latest_city_readings
SELECT country, city, dt AS last_measured_date, average_temperature, average_temperature_uncertainty
FROM latest_city_readings
WHERE basis = 'measured' AND year(dt) >= 2000
