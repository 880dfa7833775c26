-- The extract with one row per line and column.
FROM raw_visits UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
