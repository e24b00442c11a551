-- Split at the quotes, the odd-numbered stretches of a line are those outside quotes.
WITH measured AS (
    SELECT *,
           if(line = '', 0, len(string_split(
               array_to_string(list_filter(string_split(line, '"'), lambda _, n: n % 2 = 1), ''),
               if(feed = 'demographics', ';', ',')
           )))::INTEGER AS found_fields
    FROM download_lines
)
SELECT body.file_name, body.line_no,
       CASE WHEN header.found_fields IS NULL THEN 'no_header'
            WHEN body.line = '' THEN 'empty'
            WHEN body.found_fields < header.found_fields THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason,
       header.found_fields AS expected_fields, body.found_fields, body.line
FROM measured AS body
LEFT JOIN measured AS header ON header.file_name = body.file_name AND header.line_no = 1
WHERE body.line_no <> 1 AND body.found_fields IS DISTINCT FROM header.found_fields
