-- builds on: age_bin_totals, common_income, dated_sales, dated_tax
-- builds on: final_county_labour, shops_all_pages
WITH sizes AS (
    SELECT county, year, sum(total)::BIGINT AS global_total_pop,
           trunc(sum(rate * total))::BIGINT AS expected_consumers
    FROM age_bin_totals SEMI JOIN population_by_age USING (county, year)
    GROUP BY ALL
), spellings AS (
    SELECT county, trim(replace(lower(county), 'county', ''), ' ') AS a
    FROM (SELECT county FROM dated_sales UNION SELECT county FROM dated_tax
          UNION SELECT county FROM common_income UNION SELECT county FROM final_county_labour
          UNION SELECT county FROM shops_all_pages)
), known AS (
    SELECT DISTINCT county AS name, trim(replace(lower(county), 'county', ''), ' ') AS b FROM sizes
), names AS (
    SELECT county, first(name ORDER BY name <> county, a <> b, name) AS name
    FROM spellings
    JOIN known ON list_bool_or([
        left(a, i) = left(b, i) AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
        FOR i IN generate_series(0, length(a))])
    GROUP BY county
), incomes AS (
    SELECT name AS county, year,
           trunc(avg(income) FILTER (column_name = 'median_household_income'))::BIGINT
               AS median_household_income,
           trunc(avg(income) FILTER (column_name = 'per_capita_personal_income'))::BIGINT
               AS per_capita_personal_income,
           trunc(avg(income) FILTER (column_name = 'total_personal_income'))::BIGINT
               AS total_personal_income
    FROM common_income JOIN names USING (county)
    WHERE areatyname = 'County'
    GROUP BY name, year
), sales AS (
    SELECT name AS county, year,
           sum(med_sales)::BIGINT AS med_sales, sum(rec_sales)::BIGINT AS rec_sales
    FROM (SELECT DISTINCT ON (name, month_start) * FROM dated_sales JOIN names USING (county)
          ORDER BY published_at DESC NULLS LAST, med_sales DESC, rec_sales DESC)
    GROUP BY name, year
), tax AS (
    SELECT name AS county, year,
           sum(med_tax_rev)::BIGINT AS med_tax_rev, sum(rec_tax_rev)::BIGINT AS rec_tax_rev
    FROM (SELECT DISTINCT ON (name, month_start) * FROM dated_tax JOIN names USING (county)
          ORDER BY published_at DESC NULLS LAST, med_tax_rev DESC, rec_tax_rev DESC)
    GROUP BY name, year
), labour AS (
    SELECT name AS county, periodyear AS year, laborforce, emp, unemp, unemprate
    FROM final_county_labour JOIN names USING (county)
    WHERE periodtype = 1 AND isfinite(unemprate)
    QUALIFY row_number() OVER (
        PARTITION BY name, periodyear
        ORDER BY adjusted IS DISTINCT FROM 0, published_at DESC,
                 laborforce DESC, emp DESC, unemp DESC, unemprate DESC) = 1
), shops AS (
    SELECT name AS county, year, sum(med)::BIGINT AS med, sum(rec)::BIGINT AS rec
    FROM shops_all_pages JOIN names USING (county)
    GROUP BY name, year
)
FROM (FROM (SELECT DISTINCT county FROM sizes), (SELECT DISTINCT year FROM sizes))
LEFT JOIN sizes USING (county, year)
LEFT JOIN incomes USING (county, year)
LEFT JOIN sales USING (county, year)
LEFT JOIN tax USING (county, year)
LEFT JOIN labour USING (county, year)
LEFT JOIN shops USING (county, year)
