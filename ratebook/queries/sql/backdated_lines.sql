SELECT batch_id, service, destination, count(*) AS n_cards, max(valid_from) AS earliest_allowed
FROM reach
WHERE status = 0 AND is_later
GROUP BY ALL
