-- builds on: dated_sales, dated_tax
SELECT county, month_start,
       med_sales + rec_sales AS total_sales,
       med_tax_rev + rec_tax_rev AS total_tax,
       if(total_sales > 0, total_tax / total_sales, NULL) AS tax_rate
FROM dated_sales JOIN dated_tax USING (county, month_start)
