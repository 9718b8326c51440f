WITH RECURSIVE needs AS (
    SELECT DISTINCT batch_id, card_id,
           dense_rank() OVER (ORDER BY effective_at NULLS LAST, batch_id) AS turn
    FROM reach
    WHERE status = 0
),
chains (batch_id, wave) AS (
    SELECT batch_id, 1 FROM pending
    UNION
    SELECT later.batch_id, wave + 1
    FROM chains
    JOIN needs earlier USING (batch_id)
    JOIN needs later ON later.card_id = earlier.card_id AND later.turn > earlier.turn
)
SELECT batch_id, max(wave) AS wave, count(DISTINCT card_id) AS n_cards
FROM chains LEFT JOIN needs USING (batch_id)
GROUP BY ALL
