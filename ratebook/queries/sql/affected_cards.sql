SELECT DISTINCT batch_id, card_id, card_version, valid_from, effective_at,
       if(is_later, 'ERR', 'ADD') AS card_action,
       if(NOT is_later AND has_draft AND effective_at IS NOT NULL, card_version + 1, NULL)
           AS next_version
FROM reach
WHERE status = 0
