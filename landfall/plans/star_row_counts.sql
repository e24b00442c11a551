-- The number of rows in each table of the star.
-- uses: plans/build_arrivals_fact, plans/build_time_dimension, plans/build_country_dimension
-- uses: plans/build_demographics_dimension, plans/build_airport_dimension
-- uses: plans/build_city_temperature_dimension
SELECT 'immigrations' AS table_name, count(*) AS row_count FROM build_arrivals_fact
UNION ALL SELECT 'time', count(*) FROM build_time_dimension
UNION ALL SELECT 'countries', count(*) FROM build_country_dimension
UNION ALL SELECT 'demographics', count(*) FROM build_demographics_dimension
UNION ALL SELECT 'airports', count(*) FROM build_airport_dimension
UNION ALL SELECT 'city_temperatures', count(*) FROM build_city_temperature_dimension
