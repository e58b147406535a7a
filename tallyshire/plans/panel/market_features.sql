-- builds on: county_year_panel
SELECT * NOT LIKE 'expected_consumers_%',
       expected_consumers_u18 + expected_consumers_18_29 + expected_consumers_30_49
           + expected_consumers_50_64 + expected_consumers_65_plus AS total_expected_consumers,
       med_sales + rec_sales AS total_rev,
       coalesce(rec_sales // nullif(rec, 0), 0) AS rec_sales_per_shop,
       coalesce(med_sales // nullif(med, 0), 0) AS med_sales_per_shop,
       coalesce(total_rev // nullif(med + rec, 0), 0) AS total_sales_per_shop
FROM county_year_panel
