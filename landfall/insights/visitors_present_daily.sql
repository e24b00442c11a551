-- uses: insights/port_stays
WITH sound AS (
    SELECT * FROM port_stays
    WHERE first_day IS NOT NULL AND (last_day IS NULL OR last_day >= first_day)
),
events AS (
    SELECT port_code, first_day AS day, 1 AS step FROM sound
    UNION ALL
    SELECT port_code, last_day, -1 FROM sound WHERE last_day IS NOT NULL
)
SELECT port_code, day, count(*) FILTER (step = 1) AS arrived,
       count(*) FILTER (step = -1) AS departed,
       (sum(sum(step)) OVER (PARTITION BY port_code ORDER BY day))::BIGINT AS present
FROM events
GROUP BY port_code, day
