-- builds on: dated_sales, dated_tax
SELECT county, month_start, med_sales, rec_sales, med_tax_rev, rec_tax_rev
FROM dated_sales LEFT JOIN dated_tax USING (county, month_start)
WHERE county IS NOT NULL
