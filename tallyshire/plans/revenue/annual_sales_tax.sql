-- builds on: monthly_sales_with_tax
SELECT county, year(month_start)::INT AS year,
       sum(med_sales)::BIGINT AS med_sales,
       sum(rec_sales)::BIGINT AS rec_sales,
       coalesce(sum(med_tax_rev), 0)::BIGINT AS med_tax_rev,
       coalesce(sum(rec_tax_rev), 0)::BIGINT AS rec_tax_rev
FROM monthly_sales_with_tax
GROUP BY ALL
