WITH marked AS (
    SELECT *, coalesce(age BETWEEN 0 AND 120, false) AS binned FROM population_by_age
)
SELECT county, year, count(*) AS row_count,
       count(DISTINCT age) FILTER (binned) AS distinct_ages,
       count(*) FILTER (NOT binned) AS unbinned_rows,
       coalesce(sum(total_population) FILTER (NOT binned), 0)::BIGINT AS unbinned_people,
       count(*) - count(male_population + female_population + total_population) AS incomplete_rows,
       count(*) FILTER (male_population + female_population <> total_population) AS mismatched_rows,
       count(*) - count(DISTINCT (tract, age)) AS repeated_rows
FROM marked
GROUP BY county, year
