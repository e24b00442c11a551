SELECT port.code AS port_code, port.city AS port_city, port.state AS state_code, census.state,
       median_age, male_population, female_population, total_population, number_of_veterans,
       foreign_born, average_household_size AS avg_household_size, race, "count"
FROM port_codes AS port
JOIN (SELECT DISTINCT * FROM city_demographics) AS census
  ON upper(census.city) = upper(port.city) AND upper(census.state_code) = upper(port.state)
