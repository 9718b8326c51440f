SELECT * FROM resolved WHERE COLUMNS('_id$') IS NOT NULL
