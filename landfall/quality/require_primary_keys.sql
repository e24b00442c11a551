-- A concatenation is null if any of its parts is.
WITH counts (table_name, rows_read, rows_kept) AS (
    SELECT 'raw_arrivals', count(*), count(cicid) FROM raw_arrivals
    UNION ALL SELECT 'port_codes', count(*), count(code) FROM port_codes
    UNION ALL SELECT 'country_codes', count(*), count(code) FROM country_codes
    UNION ALL SELECT 'airport_codes', count(*), count(ident) FROM airport_codes
    UNION ALL SELECT 'city_demographics', count(*), count(city || state_code || race)
              FROM city_demographics
    UNION ALL SELECT 'country_readings', count(*), count(dt || country) FROM country_readings
    UNION ALL SELECT 'city_readings', count(*), count(dt || city || country) FROM city_readings
)
SELECT table_name, rows_kept, rows_read - rows_kept AS rows_rejected FROM counts
