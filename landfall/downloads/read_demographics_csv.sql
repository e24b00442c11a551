-- uses: downloads/typed_lines
SELECT file_name, fields[1] AS city, fields[2] AS state, doubles[3] AS median_age,
       ints[4] AS male_population, ints[5] AS female_population, ints[6] AS total_population,
       ints[7] AS number_of_veterans, ints[8] AS foreign_born,
       doubles[9] AS average_household_size, fields[10] AS state_code, fields[11] AS race,
       ints[12] AS "count"
FROM typed_lines
WHERE feed = 'demographics' AND len(fields) = 12
  AND list_count([fields[3], fields[9]]) = list_count([doubles[3], doubles[9]])
  AND list_count(fields[4:8] || [fields[12]]) = list_count(ints[4:8] || [ints[12]])
