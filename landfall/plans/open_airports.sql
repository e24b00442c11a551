-- Each open airport once, with its coordinates where they are numbers and its port if it has one.
WITH items AS (
    SELECT DISTINCT *,
           list_transform(
               string_split(coordinates, ','),
               lambda item: nullif(
                   regexp_extract(item, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '')
           ) AS numbers
    FROM airport_codes
    WHERE type <> 'closed'
)
SELECT items.* EXCLUDE (numbers), numbers[1] AS longitude_text, numbers[2] AS latitude_text,
       port.code AS port_code, port.city AS port_city, port.state AS state_code
FROM items
LEFT JOIN port_codes AS port
  ON port.code = iata_code AND iso_country = 'US' AND iso_region = 'US-' || trim(port.state, ' ')
