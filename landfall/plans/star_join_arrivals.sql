-- uses: plans/reports, plans/build_airport_dimension, plans/build_demographics_dimension
-- uses: plans/build_city_temperature_dimension
SELECT arrival.*, quarter(arrival_date)::INTEGER AS quarter,
       port.city AS port_city, port.state AS state_code, listed.country,
       (SELECT min(name) FROM build_airport_dimension AS d
        WHERE d.port_code = arrival.port_code) AS airport_name,
       (SELECT max(d.total_population) FROM build_demographics_dimension AS d
        WHERE d.port_code = arrival.port_code) AS total_population,
       (SELECT max(average_temperature) FROM build_city_temperature_dimension AS d
        WHERE d.port_code = arrival.port_code) AS port_temperature
FROM (SELECT DISTINCT immigration_id, port_code, country_of_citizenship AS country_code,
             arrival_date
      FROM reports) AS arrival
LEFT JOIN port_codes AS port ON port.code = arrival.port_code
LEFT JOIN country_codes AS listed ON listed.code = arrival.country_code
