-- builds on: population_profile, county_income, annual_sales_tax
-- builds on: county_unemployment, shops_by_year
SELECT county, year,
       COLUMNS('^consumer_fraction_'),
       trunc(COLUMNS('^expected_consumers_.*'))::BIGINT AS "\0",
       COLUMNS('_population_'), global_total_pop,
       median_household_income, per_capita_personal_income, total_personal_income,
       med_sales, rec_sales, med_tax_rev, rec_tax_rev,
       laborforce, emp, unemp, if(isfinite(unemprate), unemprate, NULL) AS unemprate,
       med, rec
FROM population_profile
FULL JOIN county_income USING (county, year)
FULL JOIN annual_sales_tax USING (county, year)
FULL JOIN county_unemployment USING (county, year)
FULL JOIN shops_by_year USING (county, year)
