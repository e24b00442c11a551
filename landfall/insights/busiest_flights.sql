-- uses: plans/all_reports
WITH flown AS (
    SELECT port_code, trim(upper(airline), ' ') AS airline,
           coalesce(nullif(ltrim(trim(upper(fltno), ' '), '0'), ''), '0') AS flight,
           arrival_date, cicid
    FROM all_reports
    WHERE i94mode = 1 AND arrival_date IS NOT NULL AND cicid IS NOT NULL AND port_code IS NOT NULL
      AND trim(airline, ' ') <> '' AND trim(fltno, ' ') <> ''
),
totals AS (
    SELECT port_code, airline, flight, count(DISTINCT cicid) AS arrivals,
           count(DISTINCT arrival_date) AS days_flown
    FROM flown GROUP BY ALL
),
peaks AS (
    SELECT port_code, airline, flight, arrival_date AS peak_day,
           count(DISTINCT cicid) AS peak_arrivals
    FROM flown GROUP BY 1, 2, 3, 4
    QUALIFY 1 = row_number() OVER (
        PARTITION BY port_code, airline, flight ORDER BY peak_arrivals DESC, peak_day
    )
)
SELECT *, (dense_rank() OVER (PARTITION BY port_code ORDER BY arrivals DESC))::INTEGER AS rank
FROM totals JOIN peaks USING (port_code, airline, flight)
QUALIFY rank <= 5
