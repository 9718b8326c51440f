WITH texts (table_name, fields) AS (
    SELECT 'price_mapping', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM price_mapping
    UNION ALL SELECT 'price_batches', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM price_batches
    UNION ALL SELECT 'catalog_codes', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM catalog_codes
    UNION ALL SELECT 'card_versions', list_value(UNPACK(COLUMNS(*)::TEXT)) FROM card_versions
)
SELECT table_name, count(fields) AS n_rows,
       coalesce(sum(len([field FOR field IN fields IF field <> ''])), 0)::BIGINT AS n_values
FROM unnest(['price_mapping', 'price_batches', 'catalog_codes', 'card_versions']) names (table_name)
LEFT JOIN texts USING (table_name)
GROUP BY ALL
