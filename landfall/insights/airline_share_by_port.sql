WITH shares AS (
    SELECT i94port AS port_code, trim(upper(airline), ' ') AS airline,
           count(DISTINCT cicid) AS arrivals,
           arrivals / sum(arrivals) OVER (PARTITION BY i94port) AS share
    FROM raw_arrivals
    WHERE i94mode = 1 AND cicid IS NOT NULL AND i94port IS NOT NULL AND trim(airline, ' ') <> ''
    GROUP BY 1, 2
)
SELECT *, sum(share * share) OVER (PARTITION BY port_code) AS concentration FROM shares
