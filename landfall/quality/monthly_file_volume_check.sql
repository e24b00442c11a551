WITH delivered AS (SELECT date_trunc('month', file_month)::DATE AS month FROM raw_arrivals),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS file_month
    FROM delivered
),
counted AS (
    SELECT file_month, count(month) AS rows_read,
           median(count(month)) OVER (
               ORDER BY file_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN delivered ON month = file_month
    GROUP BY file_month
)
SELECT *,
       CASE WHEN rows_read = 0 THEN 'missing'
            WHEN baseline IS NULL THEN 'first'
            WHEN rows_read < 0.75 * baseline THEN 'low'
            WHEN rows_read > 1.25 * baseline THEN 'high'
            ELSE 'ok' END AS status
FROM counted
