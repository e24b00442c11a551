-- Wrapped in a list, a null counts as a value of its own.
WITH disputes AS (
    SELECT cicid, string_agg(name, ',' ORDER BY name) AS differing_columns
    FROM (SELECT cicid, count(DISTINCT [COLUMNS(* EXCLUDE (cicid, file_month))])
          FROM raw_arrivals GROUP BY cicid)
    UNPIVOT (n FOR name IN (i94yr, i94mon, i94cit, i94port, arrdate, i94mode, depdate, i94visa,
                            occup, entdepu, biryear, airline, fltno))
    WHERE n > 1
    GROUP BY cicid
)
SELECT cicid, count(*) AS reports,
       count(DISTINCT (i94yr, i94mon, i94cit, i94port, arrdate, i94mode, depdate, i94visa, occup,
                       entdepu, biryear, airline, fltno)) AS versions,
       min(file_month) AS first_file, max(file_month) AS last_file, differing_columns
FROM raw_arrivals
JOIN disputes USING (cicid)
GROUP BY cicid, differing_columns
