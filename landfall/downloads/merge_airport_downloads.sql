-- uses: downloads/airport_records
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, fetched_on) FROM airport_records
    WHERE ident IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ident ORDER BY fetched_on DESC, file_name DESC, line_no DESC
    )
),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM airport_codes)
SELECT DISTINCT *, 'unchanged' AS change FROM airport_codes ANTI JOIN changed USING (ident)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN airport_codes USING (ident)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN airport_codes USING (ident)
