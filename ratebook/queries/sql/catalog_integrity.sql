WITH children (check_name, id, version) AS (
    SELECT 'line_batch', batch_id, 0 FROM price_lines
    UNION ALL SELECT 'link_plan', plan_id, plan_version FROM plan_links
    UNION ALL SELECT 'link_card', card_id, 0 FROM plan_links
    UNION ALL SELECT 'zone_header', card_id, card_version FROM card_zones
    UNION ALL SELECT 'entry_header', card_id, card_version FROM card_entries
    UNION ALL SELECT 'element_entry', entry_id, 0 FROM card_elements
    UNION ALL SELECT 'param_element', element_id, 0 FROM card_params
),
parents (check_name, id, version) AS (
    SELECT 'line_batch', batch_id, 0 FROM price_batches
    UNION SELECT 'link_plan', model_id, model_version FROM model_versions WHERE kind = 'plan'
    UNION SELECT 'link_card', card_id, 0 FROM card_versions
    UNION SELECT 'zone_header', card_id, card_version FROM card_versions
    UNION SELECT 'entry_header', card_id, card_version FROM card_versions
    UNION SELECT 'element_entry', entry_id, 0 FROM card_entries
    UNION SELECT 'param_element', element_id, 0 FROM card_elements
),
judged AS (
    SELECT c.*, c.id IS NULL OR c.version IS NULL AS has_null, NOT has_null AND p.id IS NULL AS is_orphan
    FROM children c LEFT JOIN parents p USING (check_name, id, version)
)
SELECT check_name, count(has_null) AS n_rows, count(*) FILTER (has_null) AS n_null,
       count(*) FILTER (is_orphan) AS n_orphans,
       count(DISTINCT (id, version)) FILTER (is_orphan) AS n_missing_parents
FROM unnest(['line_batch', 'link_plan', 'link_card', 'zone_header', 'entry_header', 'element_entry',
             'param_element']) checks (check_name)
LEFT JOIN judged USING (check_name)
GROUP BY ALL
