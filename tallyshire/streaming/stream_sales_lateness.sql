WITH arrivals AS (
    SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on,
           if(county IS NOT NULL AND year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12,
              date_diff('month', make_date(year, month, 1), published_on), NULL) AS months_behind
    FROM monthly_sales
    WHERE published_at IS NOT NULL
)
SELECT published_on, count(*) AS reports,
       count(*) FILTER (months_behind IS NULL) AS invalid,
       count(*) FILTER (months_behind > 2) AS late,
       max(months_behind)::INT AS max_lag
FROM arrivals
GROUP BY ALL
