-- builds on: licence_registry, licence_pairs
WITH outcomes AS (
    SELECT file_path, 0 AS table_idx, row_idx, count(county) AS pairs
    FROM licence_registry LEFT JOIN licence_pairs USING (file_path, row_idx)
    GROUP BY ALL
)
SELECT file_path, count(*) AS grid_rows,
       count(*) FILTER (table_idx <> 0) AS other_table_rows,
       count(pairs) AS licences,
       count(*) FILTER (pairs >= 1) AS "matched",
       count(*) FILTER (pairs >= 2) AS multiplied,
       count(*) FILTER (pairs = 0) / nullif(count(pairs), 0) AS loss_rate
FROM licence_cells LEFT JOIN outcomes USING (file_path, table_idx, row_idx)
GROUP BY ALL
