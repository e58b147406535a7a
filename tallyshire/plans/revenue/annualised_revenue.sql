-- builds on: dated_sales
WITH years AS (
    SELECT county, year, sum(med_sales + rec_sales)::BIGINT AS revenue,
           max(max(month)) OVER (PARTITION BY year) AS last_month
    FROM dated_sales WHERE county IS NOT NULL GROUP BY county, year
), scaled AS (
    SELECT *, revenue * 12 / last_month AS full_year_rev FROM years
)
SELECT this.*, this.full_year_rev / earlier.full_year_rev - 1 AS growth
FROM scaled AS this
LEFT JOIN scaled AS earlier
       ON earlier.county = this.county AND earlier.year = this.year - 1
      AND earlier.full_year_rev > 0
