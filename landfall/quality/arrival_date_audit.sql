-- uses: plans/all_reports
SELECT *, count(*) AS row_count
FROM (
    SELECT cicid, file_month, 'no_arrival_date' AS problem FROM all_reports
    WHERE arrival_date IS NULL
    UNION ALL
    SELECT cicid, file_month, 'bad_departure_date' FROM all_reports
    WHERE depdate IS NOT NULL AND departure_date IS NULL
    UNION ALL
    SELECT cicid, file_month, 'departure_before_arrival' FROM all_reports
    WHERE departure_date < arrival_date
    UNION ALL
    SELECT cicid, file_month, 'month_mismatch' FROM all_reports
    WHERE arrival_date IS NOT NULL
      AND (trunc(i94yr) IS DISTINCT FROM year(arrival_date)
           OR trunc(i94mon) IS DISTINCT FROM month(arrival_date))
)
WHERE cicid IS NOT NULL
GROUP BY ALL
