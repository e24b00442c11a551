-- The lines below the headers, with each field also as every type that it can be read as.
-- uses: downloads/split_lines
SELECT *,
       list_transform(fields, lambda field:
           if(regexp_full_match(field, '[+-]?\d+'), TRY_CAST(field AS INTEGER), NULL)) AS ints,
       list_transform(fields, lambda field:
           if(regexp_full_match(field, '[+-]?\d+'), TRY_CAST(field AS BIGINT), NULL)) AS bigints,
       list_transform(fields, lambda field:
           if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              TRY_CAST(field AS DOUBLE), NULL)) AS doubles,
       list_transform(fields, lambda field:
           if(regexp_full_match(field, '\d{4}-\d\d-\d\d') AND field >= '0001',
              TRY_CAST(field AS DATE), NULL)) AS dates
FROM split_lines
WHERE line_no <> 1
