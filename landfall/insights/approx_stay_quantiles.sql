-- uses: insights/port_stays
SELECT port_code, stays, lengths[(stays + 1) // 2] AS p50_days,
       lengths[(9 * stays + 9) // 10] AS p90_days, lengths[(99 * stays + 99) // 100] AS p99_days
FROM (SELECT port_code, count(*) AS stays,
             list_sort(list((last_day - first_day)::INTEGER)) AS lengths
      FROM port_stays WHERE last_day >= first_day GROUP BY port_code)
