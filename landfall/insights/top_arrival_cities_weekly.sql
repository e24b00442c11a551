-- uses: insights/city_reports
SELECT *,
       (dense_rank() OVER (PARTITION BY iso_year, iso_week ORDER BY arrivals DESC))::INTEGER AS rank
FROM (SELECT isoyear(arrival_date)::INTEGER AS iso_year, week(arrival_date)::INTEGER AS iso_week,
             city, state, count(DISTINCT immigration_id) AS arrivals
      FROM city_reports WHERE arrival_date IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
