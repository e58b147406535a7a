-- builds on: entries_of_all_pages
SELECT * EXCLUDE (table_idx, zip_number) FROM entries_of_all_pages WHERE table_idx = 0
