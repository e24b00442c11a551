-- uses: plans/reports
WITH counts AS (
    SELECT country_of_citizenship AS country_code,
           date_trunc('month', arrival_date)::DATE AS arrival_month,
           count(DISTINCT immigration_id) AS arrivals
    FROM reports
    WHERE country_of_citizenship IS NOT NULL AND arrival_date IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*, coalesce(last_month.arrivals, 0) AS previous_month,
       coalesce(last_year.arrivals, 0) AS previous_year,
       (counts.arrivals - last_month.arrivals) / last_month.arrivals AS month_growth,
       (counts.arrivals - last_year.arrivals) / last_year.arrivals AS year_growth
FROM counts
LEFT JOIN counts AS last_month ON last_month.country_code = counts.country_code
      AND last_month.arrival_month + INTERVAL 1 MONTH = counts.arrival_month
LEFT JOIN counts AS last_year ON last_year.country_code = counts.country_code
      AND last_year.arrival_month + INTERVAL 1 YEAR = counts.arrival_month
