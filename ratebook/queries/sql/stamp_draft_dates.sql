WITH due AS (
    SELECT DISTINCT ON (card_id) card_id, batch_id, effective_at
    FROM reach
    WHERE status = 0 AND NOT is_later
    ORDER BY card_id, effective_at NULLS LAST, batch_id
)
SELECT h.card_id, card_version, if(batch_id IS NULL, valid_from, effective_at) AS valid_from, batch_id
FROM card_versions h LEFT JOIN due ON due.card_id = h.card_id AND card_version = 0
