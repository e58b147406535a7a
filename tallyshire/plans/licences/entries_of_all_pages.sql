-- The shops in each file's first table and on the later pages of PDFs.
WITH files AS (
    SELECT *, regexp_extract(file_path, '(?s)^.*/') AS folder,
           split_part(split_part(file_path, '/', -1), '.', 1) AS stem
    FROM licence_cells
), headers AS (
    SELECT file_path AS header_path, cells AS header,
           [lower(heading) FOR heading IN cells] AS names
    FROM licence_cells WHERE table_idx = 0 AND row_idx = 1
), entries AS (
    SELECT files.*,
           [cells[i] FOR i IN generate_series(1, len(cells))
                     IF header[i] IS DISTINCT FROM 'License Type '] AS fields
    FROM files LEFT JOIN headers ON header_path = file_path
    WHERE suffix(file_path, '.xlsx') AND table_idx = 0 AND row_idx >= 2
      AND NOT (stem = 'rec_2018' AND row_idx = 287)
    UNION ALL
    SELECT files.*,
           [cells[list_position(names, field)]
            FOR field IN ['licensee', 'dba', 'license_num', 'address', 'city', 'zip']]
    FROM files LEFT JOIN headers ON header_path = folder || 'med_2014.pdf'
    WHERE suffix(file_path, '.pdf') AND stem IN ('med_2014', 'rec_2014')
      AND (table_idx > 0 OR table_idx = 0 AND row_idx >= if(stem = 'med_2014', 2, 1))
    UNION ALL
    SELECT *, [NULL, NULL, NULL, NULL, NULL, split(cells[1], chr(10))[2]]
    FROM files
    WHERE suffix(file_path, '.pdf') AND stem = 'rec_2015'
      AND (table_idx > 0 OR table_idx = 0 AND row_idx NOT IN (0, 29))
    UNION ALL
    SELECT *, [NULL, NULL, NULL, NULL, NULL, split(cells[1], chr(10))[-1]]
    FROM files
    WHERE suffix(file_path, '.pdf') AND stem = 'med_2015' AND table_idx >= 0
)
SELECT file_path, table_idx, row_idx,
       if(stem[:3] = 'ret', 'rec', stem[:3]) AS source, try_cast(right(stem, 4) AS INT) AS year,
       fields[1] AS licensee, fields[2] AS dba, fields[3] AS license_num,
       fields[4] AS address, fields[5] AS city, fields[6] AS zip,
       nullif(regexp_extract(zip, '^[ \t-\r]*([0-9]{1,15})(\.0+)?[ \t-\r]*$', 1), '')::BIGINT
           AS zip_number
FROM entries
WHERE regexp_matches(stem, '[0-9]{4}$')
