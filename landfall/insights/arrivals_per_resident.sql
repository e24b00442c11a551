-- uses: insights/census_cities
SELECT * EXCLUDE (largest_race),
       if(total_population > 0, 1000 * visitors / total_population, NULL) AS visitors_per_thousand,
       if(total_population > 0, foreign_born / total_population, NULL) AS foreign_born_share,
       largest_race
FROM census_cities
