SELECT file_month, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       null_count / row_count AS null_share, null_share > 0.5 AS mostly_null
FROM (SELECT file_month, COLUMNS(* EXCLUDE (file_month)) IS NULL FROM raw_arrivals)
UNPIVOT (is_null FOR column_name IN (cicid, i94yr, i94mon, i94cit, i94port, arrdate, i94mode,
                                     depdate, i94visa, occup, entdepu, biryear, airline, fltno))
GROUP BY file_month, column_name
