WITH moved AS (
    SELECT card_id, card_version FROM headers
    QUALIFY card_version
        < max(card_version) FILTER (valid_from <= TIMESTAMP '2025-01-01') OVER (PARTITION BY card_id)
)
SELECT m.card_id, m.card_version,
       (SELECT count(*) FROM card_zones z
        WHERE z.card_id = m.card_id AND z.card_version = m.card_version) AS n_zones,
       count(DISTINCT entry_id) AS n_entries, count(DISTINCT element_id) AS n_elements,
       count(slot) AS n_params
FROM moved m
LEFT JOIN card_entries USING (card_id, card_version)
LEFT JOIN card_elements USING (entry_id)
LEFT JOIN card_params USING (element_id)
GROUP BY m.card_id, m.card_version
