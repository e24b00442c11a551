-- uses: plans/all_reports
SELECT sas_date,
       year(sas_date)::INTEGER AS year,
       month(sas_date)::INTEGER AS month,
       day(sas_date)::INTEGER AS day,
       week(sas_date)::INTEGER AS weekofyear,
       quarter(sas_date)::INTEGER AS quarter,
       dayofweek(sas_date)::INTEGER + 1 AS dayofweek,
       min(file_month) AS added_by
FROM (SELECT arrival_date AS sas_date, file_month FROM all_reports
      UNION ALL
      SELECT departure_date, file_month FROM all_reports)
WHERE sas_date IS NOT NULL
GROUP BY sas_date
