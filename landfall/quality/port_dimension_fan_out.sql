-- uses: plans/build_airport_dimension, plans/build_demographics_dimension
-- uses: plans/build_city_temperature_dimension
SELECT *,
       greatest(airport_rows, 1) * greatest(demographic_rows, 1) * greatest(temperature_rows, 1)
           AS fan_out
FROM (
    SELECT code AS port_code,
           (SELECT count(DISTINCT cicid) FROM raw_arrivals WHERE i94port = code) AS arrivals,
           (SELECT count(*) FROM build_airport_dimension AS d WHERE d.port_code = code)
               AS airport_rows,
           (SELECT count(*) FROM build_demographics_dimension AS d WHERE d.port_code = code)
               AS demographic_rows,
           (SELECT count(*) FROM build_city_temperature_dimension AS d WHERE d.port_code = code)
               AS temperature_rows
    FROM port_codes
)
