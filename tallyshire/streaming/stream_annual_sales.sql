SELECT county, year, count(*) AS reports,
       sum(if(isfinite(med_sales), trunc(med_sales), 0)::BIGINT)::BIGINT AS med_sales,
       sum(if(isfinite(rec_sales), trunc(rec_sales), 0)::BIGINT)::BIGINT AS rec_sales
FROM (SELECT DISTINCT * FROM monthly_sales)
WHERE county IS NOT NULL AND year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
GROUP BY ALL
