-- uses: plans/open_airports
SELECT port_code, port_city, state_code, name, type,
       coalesce(elevation_ft, 0) AS elevation_feet,
       ceil(elevation_feet::DECIMAL(18, 0) * 0.3048::DECIMAL(20, 4))::INTEGER AS elevation_metres,
       continent, iso_country, iso_region, municipality, gps_code, iata_code,
       longitude_text::FLOAT AS longitude, latitude_text::FLOAT AS latitude
FROM open_airports
WHERE port_code IS NOT NULL
