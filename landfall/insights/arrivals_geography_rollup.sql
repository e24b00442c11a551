-- uses: plans/reports
WITH located AS (
    SELECT year, month, trim(upper(state), ' ') AS state, port_code, immigration_id
    FROM reports LEFT JOIN port_codes ON code = port_code
    WHERE year IS NOT NULL AND month IS NOT NULL
)
SELECT year, month, 'port' AS level, state, port_code, count(DISTINCT immigration_id) AS arrivals
FROM located GROUP BY year, month, state, port_code
UNION ALL
SELECT year, month, 'state', state, NULL, count(DISTINCT immigration_id)
FROM located GROUP BY year, month, state
UNION ALL
SELECT year, month, 'total', NULL, NULL, count(DISTINCT immigration_id)
FROM located GROUP BY year, month
