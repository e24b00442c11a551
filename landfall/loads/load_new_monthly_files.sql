WITH numbered AS (
    SELECT cicid, file_month, row_number() OVER (PARTITION BY cicid ORDER BY file_month) AS nth
    FROM raw_arrivals
),
files AS (
    SELECT file_month, count(*) AS rows_read, count(*) - count(cicid) AS rows_rejected,
           count(cicid) FILTER (nth = 1) AS rows_added,
           count(cicid) FILTER (nth > 1) AS rows_skipped
    FROM numbered
    GROUP BY file_month
)
SELECT *, (sum(rows_added) OVER (ORDER BY file_month))::BIGINT AS rows_stored FROM files
