-- builds on: panel_with_gaps
SELECT county, coalesce(COLUMNS(* EXCLUDE (county)), 0) FROM panel_with_gaps
