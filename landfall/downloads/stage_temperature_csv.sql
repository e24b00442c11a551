-- uses: downloads/temperature_records
SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM temperature_records
