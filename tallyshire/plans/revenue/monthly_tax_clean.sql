-- builds on: dated_tax
SELECT county, month_start, med_tax_rev, rec_tax_rev FROM dated_tax
