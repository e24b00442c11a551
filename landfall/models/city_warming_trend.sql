WITH observations AS (
    SELECT country, city, year(dt)::INTEGER AS year, month(dt) AS month,
           avg(average_temperature) AS temperature
    FROM (SELECT DISTINCT * FROM city_readings)
    WHERE dt IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
      AND isfinite(average_temperature)
    GROUP BY ALL
),
centred AS (
    SELECT *, year - avg(year) OVER same_month AS x,
           temperature - avg(temperature) OVER same_month AS y
    FROM observations
    WINDOW same_month AS (PARTITION BY country, city, month)
)
SELECT country, city, count(*) AS months, min(year) AS first_year, max(year) AS last_year,
       10 * sum(x * y) / sum(x * x) AS degrees_per_decade
FROM centred
GROUP BY country, city
HAVING count(*) >= 24
