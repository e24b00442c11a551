-- uses: plans/reports
WITH spans AS (
    SELECT country_of_citizenship AS country_code, visa_type, immigration_id,
           max(departure_date) - min(arrival_date) AS days
    FROM reports WHERE country_of_citizenship IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT country_code, visa_type, count(*) AS stays, count(*) FILTER (days >= 0) AS n,
           list(days::INTEGER ORDER BY days) FILTER (days >= 0) AS lengths
    FROM spans GROUP BY ALL
)
SELECT country_code, visa_type, stays, n AS completed_stays, lengths[(n + 1) // 2] AS median_days,
       lengths[(9 * n + 9) // 10] AS p90_days, list_avg(lengths) AS mean_days
FROM listed
