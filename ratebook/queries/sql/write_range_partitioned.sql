SELECT if(card_version < 2, 2, card_version::BIGINT + 1) AS upper_bound, count(*) AS n_rows,
       count(DISTINCT card_id) AS n_cards, min(entry_id) AS min_entry_id, max(entry_id) AS max_entry_id
FROM card_entries
GROUP BY ALL
