SELECT * EXCLUDE (is_current) FROM entries WHERE is_current
