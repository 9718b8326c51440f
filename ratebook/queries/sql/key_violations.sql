SELECT 'price_lines' AS table_name, concat(batch_id, '|', service, '|', destination) AS key_text,
       count(*) AS n_rows, count(DISTINCT (price, status)) AS n_variants,
       batch_id IS NULL AS has_null
FROM price_lines
GROUP BY batch_id, service, destination
HAVING n_rows > 1 OR has_null
UNION ALL
SELECT 'price_mapping',
       concat_ws('|', package_code, service_code, zone_name, band_name, usage_code, rate_type_code,
                 tier),
       count(*), count(DISTINCT (service, destination)), false
FROM price_mapping
GROUP BY package_code, service_code, zone_name, band_name, usage_code, rate_type_code, tier
HAVING count(*) > 1
