WITH lost_zones AS (
  SELECT * FROM card_zones ANTI JOIN card_versions USING (card_id, card_version)
  WHERE card_id IS NULL OR card_version IS DISTINCT FROM 0
), lost_entries AS (
  SELECT * FROM card_entries ANTI JOIN card_versions USING (card_id, card_version)
  WHERE card_id IS NULL OR card_version IS DISTINCT FROM 0
), lost_elements AS (
  SELECT 'no_parent' AS reason, * FROM card_elements ANTI JOIN card_entries USING (entry_id)
  UNION ALL
  SELECT 'parent_moved', * FROM card_elements SEMI JOIN lost_entries USING (entry_id)
), lost_params AS (
  SELECT 'no_parent' AS reason, * FROM card_params ANTI JOIN card_elements USING (element_id)
  UNION ALL
  SELECT 'parent_moved', * FROM card_params SEMI JOIN lost_elements USING (element_id)
)
SELECT 'card_zones' AS table_name, 'no_header' AS reason, card_id, card_version, zone_id
FROM lost_zones
UNION ALL BY NAME
SELECT 'card_entries' AS table_name, 'no_header' AS reason, card_id, card_version, zone_id, entry_id
FROM lost_entries
UNION ALL BY NAME
SELECT 'card_elements' AS table_name, reason, entry_id, element_id FROM lost_elements
UNION ALL BY NAME
SELECT 'card_params' AS table_name, reason, card_id, element_id, slot, tier FROM lost_params
