SELECT DISTINCT ON (batch_id, r.card_id)
       batch_id, r.card_id, effective_at, h.card_version, h.valid_from
FROM reach r LEFT JOIN headers h ON h.card_id = r.card_id AND h.valid_from <= r.effective_at
ORDER BY batch_id, r.card_id, h.card_version DESC
