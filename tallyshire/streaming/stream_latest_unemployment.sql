SELECT area, periodyear, periodtype, period, adjusted, prelim, published_at, unemprate,
       count(*) OVER series AS versions
FROM area_unemployment
WHERE COLUMNS(['area', 'periodyear', 'periodtype', 'period', 'adjusted', 'prelim']) IS NOT NULL
  AND isfinite(unemprate)
WINDOW series AS (PARTITION BY area, periodyear, periodtype, period, adjusted)
QUALIFY row_number() OVER (
    series ORDER BY prelim, published_at DESC NULLS LAST, unemprate DESC) = 1
