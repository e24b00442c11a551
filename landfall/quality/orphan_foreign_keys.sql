WITH uses AS (
    SELECT 'port' AS dimension, i94port AS used, code IS NOT NULL AS listed, city AS name,
           file_month
    FROM raw_arrivals LEFT JOIN port_codes ON code = i94port
    UNION ALL
    SELECT 'country', i94cit::VARCHAR, code IS NOT NULL, country, file_month
    FROM raw_arrivals LEFT JOIN country_codes ON code = i94cit
)
SELECT dimension, used AS code,
       CASE WHEN used IS NULL THEN 'missing' WHEN listed THEN 'placeholder'
            ELSE 'unlisted' END AS problem,
       count(*) AS row_count, min(file_month) AS first_file
FROM uses
WHERE NOT listed OR regexp_matches(name, '^(No PORT Code|No Country Code|Collapsed|INVALID)')
GROUP BY ALL
