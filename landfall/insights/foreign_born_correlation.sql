-- uses: insights/census_cities
SELECT count(*) AS cities,
       if(count(DISTINCT foreign_born) > 1 AND count(DISTINCT visitors) > 1,
          corr(foreign_born, visitors), NULL) AS correlation
FROM census_cities
WHERE foreign_born IS NOT NULL
