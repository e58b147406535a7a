-- Every licence with every directory row of its ZIP that names a county.
-- builds on: entries_of_all_pages
SELECT entry.* EXCLUDE (table_idx, zip_number), county
FROM entries_of_all_pages AS entry
JOIN zip_codes ON zip_codes.zip = coalesce(zip_number, 0)
WHERE table_idx = 0 AND county IS NOT NULL
