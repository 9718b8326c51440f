WITH histories AS (
  SELECT card_id, max(card_version) AS card_version,
         max(card_version) FILTER (valid_from <= TIMESTAMP '2025-01-01') AS source_version
  FROM card_versions WHERE card_version > 0 GROUP BY 1
), changed AS (
  SELECT card_id, card_version, source_version,
         coalesce(valid_from <= TIMESTAMP '2025-07-01', true) AS is_open
  FROM histories JOIN card_versions USING (card_id, card_version)
  WHERE source_version != card_version
), members AS (
  SELECT card_id, card_version AS version, 'zone' AS kind FROM card_zones
  UNION ALL SELECT card_id, card_version, 'entry' FROM card_entries
  UNION ALL SELECT card_id, card_version, 'element'
  FROM card_entries JOIN card_elements USING (entry_id)
  UNION ALL SELECT card_entries.card_id, card_version, 'param'
  FROM card_entries JOIN card_elements USING (entry_id) JOIN card_params USING (element_id)
)
SELECT card_id, source_version, if(is_open, 100, 20) AS status,
       if(is_open, changed.card_version + 1, NULL) AS card_version,
       count(*) FILTER (is_open AND version = source_version AND kind = 'zone') AS n_zones,
       count(*) FILTER (is_open AND version = source_version AND kind = 'entry') AS n_entries,
       count(*) FILTER (is_open AND version = source_version AND kind = 'element') AS n_elements,
       count(*) FILTER (is_open AND version = source_version AND kind = 'param') AS n_params,
       count(*) FILTER (is_open AND version = 0 AND kind = 'param') AS n_discarded
FROM changed LEFT JOIN members USING (card_id)
GROUP BY card_id, source_version, is_open, changed.card_version
