-- builds on: final_county_labour
WITH rates AS (
    SELECT county, make_date(periodyear, period, 1) AS month_start, avg(unemprate) AS rate
    FROM final_county_labour
    WHERE periodtype = 3 AND adjusted = 0 AND isfinite(unemprate)
      AND periodyear BETWEEN 1000 AND 9999 AND period BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT this.county, this.month_start, this.rate,
       count(*) AS months, avg(other.rate) AS mean_rate, stddev_samp(other.rate) AS stddev_rate
FROM rates AS this
JOIN rates AS other
  ON other.county = this.county
 AND date_diff('month', other.month_start, this.month_start) BETWEEN 0 AND 11
GROUP BY ALL
