-- builds on: licence_pairs
SELECT file_path, row_idx, source, year, licensee, zip,
       CASE WHEN regexp_full_match(coalesce(zip, ''), '[ \t-\r]*') THEN 'missing'
            WHEN zip_number IS NULL THEN 'malformed'
            WHEN zip_number IN (SELECT zip FROM zip_codes) THEN 'no_county'
            ELSE 'unknown' END AS reason
FROM entries_of_all_pages ANTI JOIN licence_pairs USING (file_path, row_idx)
WHERE table_idx = 0
