-- Tax rows with a valid month and amounts that fit a bigint, in whole dollars.
SELECT * REPLACE (
           if(isfinite(med_tax_rev), trunc(med_tax_rev), 0)::BIGINT AS med_tax_rev,
           if(isfinite(rec_tax_rev), trunc(rec_tax_rev), 0)::BIGINT AS rec_tax_rev),
       make_date(year, month, 1) AS month_start
FROM monthly_tax
WHERE year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
  AND if(isfinite(med_tax_rev), med_tax_rev >= -pow(2, 63) AND med_tax_rev < pow(2, 63), true)
  AND if(isfinite(rec_tax_rev), rec_tax_rev >= -pow(2, 63) AND rec_tax_rev < pow(2, 63), true)
