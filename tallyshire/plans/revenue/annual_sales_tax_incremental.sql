-- builds on: annual_sales_tax
WITH old_sales AS (
    FROM dated_sales WHERE coalesce(published_at < TIMESTAMPTZ '2019-01-01 00:00:00+00', true)
), old_tax AS (
    FROM dated_tax WHERE coalesce(published_at < TIMESTAMPTZ '2019-01-01 00:00:00+00', true)
), earlier AS (
    SELECT county, year,
           [sum(med_sales), sum(rec_sales),
            coalesce(sum(med_tax_rev), 0), coalesce(sum(rec_tax_rev), 0)] AS sums
    FROM old_sales LEFT JOIN old_tax USING (county, year, month)
    GROUP BY ALL
)
SELECT annual_sales_tax.*,
       CASE WHEN sums IS NULL THEN 'inserted'
            WHEN sums = [med_sales, rec_sales, med_tax_rev, rec_tax_rev] THEN 'unchanged'
            ELSE 'updated' END AS change
FROM annual_sales_tax LEFT JOIN earlier USING (county, year)
