-- Every raw report with its converted values beside the raw ones.
SELECT *,
       cicid AS immigration_id,
       TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
       TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
       i94cit AS country_of_citizenship,
       i94port AS port_code,
       CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land'
            ELSE 'Unknown' END AS mode_of_travel,
       CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student'
            ELSE if(i94visa IS NULL, 'Not Reported', 'Unknown') END AS visa_type,
       TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
       airline AS arrival_airline,
       fltno AS arrival_flightnumber,
       CASE WHEN trunc(arrdate) BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) END AS arrival_date,
       CASE WHEN trunc(depdate) BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) END AS departure_date
FROM raw_arrivals
