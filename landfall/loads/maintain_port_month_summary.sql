-- uses: plans/reports
SELECT year, month, port_code, count(*) AS arrivals
FROM (SELECT * FROM reports
      QUALIFY 1 = row_number() OVER (
          PARTITION BY immigration_id
          ORDER BY file_month DESC, year DESC, month DESC, port_code DESC
      ))
GROUP BY ALL
