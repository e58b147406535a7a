-- Sales rows with a valid month and amounts that fit a bigint, in whole dollars.
SELECT * REPLACE (
           if(isfinite(med_sales), trunc(med_sales), 0)::BIGINT AS med_sales,
           if(isfinite(rec_sales), trunc(rec_sales), 0)::BIGINT AS rec_sales),
       make_date(year, month, 1) AS month_start
FROM monthly_sales
WHERE year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
  AND if(isfinite(med_sales), med_sales >= -pow(2, 63) AND med_sales < pow(2, 63), true)
  AND if(isfinite(rec_sales), rec_sales >= -pow(2, 63) AND rec_sales < pow(2, 63), true)
