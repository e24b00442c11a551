-- The sound lines of the airport downloads.
-- uses: downloads/typed_lines
SELECT fetched_on, line_no, file_name, fields[1] AS ident, fields[2] AS type, fields[3] AS name,
       ints[4] AS elevation_ft, fields[5] AS continent, fields[6] AS iso_country,
       fields[7] AS iso_region, fields[8] AS municipality, fields[9] AS gps_code,
       fields[10] AS iata_code, fields[11] AS local_code, fields[12] AS coordinates
FROM typed_lines
WHERE feed = 'airports' AND len(fields) = 12 AND (fields[4] IS NULL OR ints[4] IS NOT NULL)
