-- builds on: dated_sales, dated_tax
WITH sales AS (
    SELECT county, year, month, count(*) AS sales_rows FROM dated_sales GROUP BY ALL
), tax AS (
    SELECT county, year, month, count(*) AS tax_rows, sum(med_tax_rev + rec_tax_rev) AS total
    FROM dated_tax GROUP BY ALL
)
SELECT county, year,
       count(sales_rows + tax_rows) AS both_months,
       count(*) FILTER (tax_rows IS NULL) AS sales_only_months,
       count(*) FILTER (sales_rows IS NULL) AS tax_only_months,
       count(*) FILTER (sales_rows > 1 OR tax_rows > 1) AS repeated_months,
       coalesce(sum(total) FILTER (sales_rows IS NULL), 0)::BIGINT AS lost_tax
FROM sales FULL JOIN tax USING (county, year, month)
WHERE county IS NOT NULL
GROUP BY ALL
