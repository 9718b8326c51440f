SELECT 'price_mapping' AS table_name, true AS created, 0::BIGINT AS rows_before,
       count(*) AS rows_after
FROM mapping
UNION ALL SELECT 'price_batches', false, count(*), 0 FROM price_batches
UNION ALL SELECT 'price_lines', false, count(*), 0 FROM price_lines
UNION ALL SELECT 'price_history', true, 0, 0
