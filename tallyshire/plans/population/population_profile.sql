-- builds on: age_bin_totals
SELECT county, year,
       max(rate) FILTER (age_bin = '<18')::DOUBLE AS consumer_fraction_u18,
       max(rate) FILTER (age_bin = '18-29')::DOUBLE AS consumer_fraction_18_29,
       max(rate) FILTER (age_bin = '30-49')::DOUBLE AS consumer_fraction_30_49,
       max(rate) FILTER (age_bin = '50-64')::DOUBLE AS consumer_fraction_50_64,
       max(rate) FILTER (age_bin = '65+')::DOUBLE AS consumer_fraction_65_plus,
       max(rate * total) FILTER (age_bin = '<18')::DOUBLE AS expected_consumers_u18,
       max(rate * total) FILTER (age_bin = '18-29')::DOUBLE AS expected_consumers_18_29,
       max(rate * total) FILTER (age_bin = '30-49')::DOUBLE AS expected_consumers_30_49,
       max(rate * total) FILTER (age_bin = '50-64')::DOUBLE AS expected_consumers_50_64,
       max(rate * total) FILTER (age_bin = '65+')::DOUBLE AS expected_consumers_65_plus,
       max(female) FILTER (age_bin = '<18') AS female_population_u18,
       max(female) FILTER (age_bin = '18-29') AS female_population_18_29,
       max(female) FILTER (age_bin = '30-49') AS female_population_30_49,
       max(female) FILTER (age_bin = '50-64') AS female_population_50_64,
       max(female) FILTER (age_bin = '65+') AS female_population_65_plus,
       max(male) FILTER (age_bin = '<18') AS male_population_u18,
       max(male) FILTER (age_bin = '18-29') AS male_population_18_29,
       max(male) FILTER (age_bin = '30-49') AS male_population_30_49,
       max(male) FILTER (age_bin = '50-64') AS male_population_50_64,
       max(male) FILTER (age_bin = '65+') AS male_population_65_plus,
       max(total) FILTER (age_bin = '<18') AS total_population_u18,
       max(total) FILTER (age_bin = '18-29') AS total_population_18_29,
       max(total) FILTER (age_bin = '30-49') AS total_population_30_49,
       max(total) FILTER (age_bin = '50-64') AS total_population_50_64,
       max(total) FILTER (age_bin = '65+') AS total_population_65_plus,
       sum(total)::BIGINT AS global_total_pop
FROM age_bin_totals
GROUP BY ALL
