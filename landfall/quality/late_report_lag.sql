-- uses: plans/reports
SELECT arrival_month, date_diff('month', arrival_month, first_file)::INTEGER AS lag_months,
       count(*) AS arrivals,
       sum(count(*)) OVER (PARTITION BY arrival_month ORDER BY lag_months)
           / sum(count(*)) OVER (PARTITION BY arrival_month) AS cumulative_share
FROM (SELECT immigration_id, date_trunc('month', arrival_date)::DATE AS arrival_month,
             min(file_month) AS first_file
      FROM reports WHERE arrival_date IS NOT NULL GROUP BY ALL)
GROUP BY arrival_month, lag_months
