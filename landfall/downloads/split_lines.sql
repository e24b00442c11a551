-- Every downloaded line with the list of its fields, unquoted, and null where empty.
SELECT *,
       CASE WHEN line = '' THEN [] ELSE list_transform(
           CASE feed WHEN 'demographics'
                     THEN regexp_extract_all(line || ';', '((?:"[^"]*"|[^;"])*);', 1)
                     ELSE regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1) END,
           lambda field: nullif(
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
       ) END AS fields
FROM download_lines
