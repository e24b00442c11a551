-- The sound lines of the temperature downloads.
-- uses: downloads/typed_lines
SELECT file_name, line_no, fetched_on, dates[1] AS dt, doubles[2] AS average_temperature,
       doubles[3] AS average_temperature_uncertainty, fields[4] AS city, fields[5] AS country
FROM typed_lines
WHERE feed = 'city_temperatures' AND len(fields) = 5 AND dates[1] IS NOT NULL
  AND list_count(fields[2:3]) = list_count(doubles[2:3]) AND list_count(fields[4:5]) = 2
