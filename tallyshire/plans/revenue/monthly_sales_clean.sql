-- builds on: dated_sales
WITH med AS (
    SELECT coalesce(list_sort(list_distinct(list(med_blank_code))), []) AS codes FROM dated_sales
), rec AS (
    SELECT coalesce(list_sort(list_distinct(list(rec_blank_code))), []) AS codes FROM dated_sales
), coded AS (
    SELECT *, (FROM med) AS med_codes, (FROM rec) AS rec_codes FROM dated_sales
)
SELECT county, month_start, med_sales, rec_sales,
       [(code IS NOT DISTINCT FROM med_blank_code)::INT FOR code IN med_codes] AS med_flags,
       [(code IS NOT DISTINCT FROM rec_blank_code)::INT FOR code IN rec_codes] AS rec_flags
FROM coded
