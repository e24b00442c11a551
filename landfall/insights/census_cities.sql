-- The cities that have both a port and census rows.
WITH visited AS (
    SELECT upper(city) AS city, upper(state) AS state, count(DISTINCT cicid) AS visitors
    FROM port_codes LEFT JOIN raw_arrivals ON i94port = code
    GROUP BY 1, 2
),
figures AS (
    SELECT upper(city) AS city, upper(state_code) AS state,
           max(total_population) AS total_population, max(foreign_born) AS foreign_born,
           first(race ORDER BY "count" DESC, race) FILTER ("count" IS NOT NULL AND race IS NOT NULL)
               AS largest_race
    FROM city_demographics
    GROUP BY 1, 2
)
SELECT * FROM visited JOIN figures USING (city, state)
