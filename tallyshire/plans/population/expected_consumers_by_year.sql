-- builds on: age_bin_totals
SELECT county, year, trunc(sum(rate * total))::BIGINT AS expected_consumers
FROM age_bin_totals
GROUP BY ALL
