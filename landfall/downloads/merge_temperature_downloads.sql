-- uses: downloads/temperature_records
WITH history AS (
    SELECT DISTINCT * FROM city_readings
    WHERE dt IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
),
winners AS (
    SELECT * EXCLUDE (file_name, line_no, fetched_on) FROM temperature_records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, city, dt ORDER BY fetched_on DESC, file_name DESC, line_no DESC
    )
)
SELECT *, 'kept' AS origin FROM history ANTI JOIN winners USING (dt, city, country)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN history USING (dt, city, country)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN history USING (dt, city, country)
