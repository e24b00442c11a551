WITH RECURSIVE links AS (
    SELECT code,
           CASE WHEN city LIKE 'Collapsed (%)%' THEN split_part(city[12:], ')', 1)
                WHEN city LIKE 'Collapsed into %' THEN city[16:] END AS successor
    FROM port_codes
),
walk AS (
    SELECT code AS port_code, code AS reached, [code] AS path FROM port_codes
    UNION ALL
    SELECT port_code, successor, list_append(path, successor)
    FROM walk JOIN links ON code = reached
    WHERE successor IS NOT NULL AND NOT list_contains(path, successor)
),
resolved AS (
    SELECT port_code,
           CASE WHEN code IS NULL THEN 'dangling' WHEN successor IS NOT NULL THEN 'cycle'
                WHEN len(path) = 1 THEN 'current' ELSE 'resolved' END AS status,
           if(successor IS NULL, code, NULL) AS final_code,
           if(final_code IS NULL, NULL, len(path) - 1)::INTEGER AS hops
    FROM walk LEFT JOIN links ON code = reached
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY port_code)
),
pools AS (
    SELECT final_code, count(DISTINCT cicid) AS pooled_arrivals
    FROM resolved LEFT JOIN raw_arrivals ON i94port = port_code
    GROUP BY ALL
)
SELECT resolved.*,
       (SELECT count(DISTINCT cicid) FROM raw_arrivals WHERE i94port = port_code) AS arrivals,
       pooled_arrivals
FROM resolved LEFT JOIN pools USING (final_code)
