WITH cells AS (
    SELECT file_month,
           unnest(['i94port', 'i94cit', 'i94mode', 'i94visa', 'airline']) AS column_name,
           unnest([i94port, i94cit::VARCHAR,
                   replace(replace(i94mode::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity'),
                   replace(replace(i94visa::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity'),
                   airline]) AS value
    FROM raw_arrivals
),
shares AS (
    SELECT file_month, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name)::DOUBLE AS share
    FROM cells
    GROUP BY file_month, column_name, value
),
files AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous
    FROM (SELECT DISTINCT file_month FROM raw_arrivals)
    QUALIFY previous IS NOT NULL
),
compared AS (
    SELECT f.file_month, column_name, value,
           coalesce(max(share) FILTER (s.file_month = f.file_month), 0) AS now,
           coalesce(max(share) FILTER (s.file_month = f.previous), 0) AS earlier
    FROM files f
    JOIN shares s ON s.file_month IN (f.file_month, f.previous)
    GROUP BY ALL
)
SELECT file_month, column_name,
       count(*) FILTER (earlier = 0) AS new_values,
       sum(abs(now - earlier)) / 2 AS drift,
       first(value ORDER BY abs(now - earlier) DESC, value NULLS FIRST) AS most_changed,
       first(now - earlier ORDER BY abs(now - earlier) DESC, value NULLS FIRST) AS share_change
FROM compared
GROUP BY ALL
