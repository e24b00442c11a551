WITH counts (table_name, rows_read, distinct_rows) AS (
    SELECT 'raw_arrivals', count(*), count(DISTINCT t) FROM raw_arrivals AS t
    UNION ALL SELECT 'port_codes', count(*), count(DISTINCT t) FROM port_codes AS t
    UNION ALL SELECT 'country_codes', count(*), count(DISTINCT t) FROM country_codes AS t
    UNION ALL SELECT 'airport_codes', count(*), count(DISTINCT t) FROM airport_codes AS t
    UNION ALL SELECT 'city_demographics', count(*), count(DISTINCT t) FROM city_demographics AS t
    UNION ALL SELECT 'country_readings', count(*), count(DISTINCT t) FROM country_readings AS t
    UNION ALL SELECT 'city_readings', count(*), count(DISTINCT t) FROM city_readings AS t
)
SELECT *, rows_read - distinct_rows AS repeated_rows, rows_read = 0 AS is_empty FROM counts
