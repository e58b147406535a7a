-- builds on: county_income
WITH figures AS (
    SELECT county, year, 'median_household_income' AS measure, median_household_income AS figure
    FROM county_income
    UNION ALL
    SELECT county, year, 'per_capita_personal_income', per_capita_personal_income
    FROM county_income
), series AS (
    SELECT county, year, measure, avg(figure) FILTER (figure > 0) AS known FROM figures GROUP BY ALL
), bracketed AS (
    SELECT this.county, this.year, this.measure, this.known,
           max(other.year) FILTER (other.year < this.year) AS x0,
           arg_max(other.known, other.year) FILTER (other.year < this.year) AS y0,
           min(other.year) FILTER (other.year > this.year) AS x1,
           arg_min(other.known, other.year) FILTER (other.year > this.year) AS y1
    FROM series AS this
    LEFT JOIN series AS other
           ON other.county = this.county AND other.measure = this.measure
          AND other.known IS NOT NULL
    GROUP BY ALL
)
SELECT county, year, measure,
       coalesce(known, y0 + (y1 - y0) * (year - x0) / (x1 - x0), y0, y1) AS value,
       CASE WHEN known IS NOT NULL THEN 'observed'
            WHEN y0 IS NOT NULL AND y1 IS NOT NULL THEN 'interpolated'
            WHEN y0 IS NOT NULL OR y1 IS NOT NULL THEN 'carried'
            ELSE 'missing' END AS method
FROM bracketed
