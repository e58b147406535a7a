-- Residents, and consumers truncated bin by bin, for every county and year.
-- builds on: age_bin_totals
SELECT county, year, sum(total)::BIGINT AS residents, sum(trunc(rate * total))::BIGINT AS consumers
FROM age_bin_totals
GROUP BY ALL
