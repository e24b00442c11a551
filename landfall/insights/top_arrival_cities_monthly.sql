-- uses: insights/city_reports
SELECT year, month, city, state, count(DISTINCT immigration_id) AS arrivals,
       (dense_rank() OVER (PARTITION BY year, month ORDER BY arrivals DESC))::INTEGER AS rank
FROM city_reports
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month, city, state
QUALIFY rank <= 10
