SELECT h.* REPLACE (n.card_version AS card_version, 'P' AS card_state, 'loader' AS modified_by,
                    TIMESTAMP '2025-07-01' AS modified_at)
FROM card_versions h JOIN next_versions n USING (card_id)
WHERE h.card_version = 0
