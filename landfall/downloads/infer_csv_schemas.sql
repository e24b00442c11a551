-- uses: downloads/split_lines, downloads/typed_lines
WITH header AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS position,
           unnest(fields) AS column_name
    FROM split_lines
    WHERE line_no = 1
)
SELECT header.file_name, position, coalesce(column_name, '') AS column_name,
       CASE count(fields[position]) WHEN 0 THEN 'string'
            WHEN count(ints[position]) THEN 'int'
            WHEN count(bigints[position]) THEN 'bigint'
            WHEN count(doubles[position]) THEN 'double'
            WHEN count(dates[position]) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(fields[position]) AS filled
FROM header
LEFT JOIN typed_lines ON typed_lines.file_name = header.file_name AND len(fields) = width
GROUP BY 1, 2, 3
