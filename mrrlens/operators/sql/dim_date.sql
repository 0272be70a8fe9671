-- Every month from the first to the last snapshot month.
SELECT CAST(m AS DATE) AS month_start, CAST(year(m) AS INTEGER) AS year,
       CAST(month(m) AS INTEGER) AS month_num, strftime(m, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS m
      FROM customer_month)
WHERE m IS NOT NULL
