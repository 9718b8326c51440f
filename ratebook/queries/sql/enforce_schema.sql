WITH texts (table_name, column_name, text, max_length, required) AS (
    SELECT 'price_mapping', 'service', service, 128, false FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'destination', destination, 128, false FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'package_code', package_code, 10, true FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'service_code', service_code, 10, true FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'zone_name', zone_name, 30, true FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'band_name', band_name, 30, true FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'usage_code', usage_code, 10, true FROM price_mapping
    UNION ALL SELECT 'price_mapping', 'rate_type_code', rate_type_code, 10, true FROM price_mapping
    UNION ALL SELECT 'price_lines', 'service', service, 128, true FROM price_lines
    UNION ALL SELECT 'price_lines', 'destination', destination, 128, true FROM price_lines
    UNION ALL SELECT 'price_batches', 'file_name', file_name, 64, true FROM price_batches
)
SELECT table_name, column_name,
       CASE WHEN length(text) > max_length THEN 'too_long'
            WHEN required AND coalesce(text, '') = '' THEN 'missing'
            WHEN text = '' THEN 'emptied' END AS problem,
       coalesce(text, '') AS bad_value, count(*) AS n_rows
FROM texts
WHERE problem IS NOT NULL
GROUP BY ALL
