-- builds on: market_features
SELECT county, year, global_total_pop, median_household_income, per_capita_personal_income,
       unemprate, total_expected_consumers, med, rec, total_rev
FROM market_features
WHERE total_rev > 0
