-- builds on: dated_sales
SELECT county, month_start, med_sales, rec_sales, published_at
FROM dated_sales
WHERE county IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY county, month_start
    ORDER BY published_at DESC NULLS LAST, med_sales DESC, rec_sales DESC) = 1
