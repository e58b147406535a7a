-- builds on: age_bin_totals
SELECT county, year, age_bin,
       male AS male_population, female AS female_population, total AS total_population,
       (sum(total) OVER (PARTITION BY county, year))::BIGINT AS global_total_pop,
       total / nullif(global_total_pop, 0) AS share
FROM age_bin_totals
