-- uses: downloads/airport_records
SELECT * EXCLUDE (fetched_on, line_no) FROM airport_records
