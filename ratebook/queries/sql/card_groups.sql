WITH RECURSIVE needs AS (SELECT DISTINCT batch_id, status, card_id FROM reach),
ties AS (SELECT DISTINCT a.card_id, b.card_id AS other FROM needs a JOIN needs b USING (batch_id)),
joined (card_id, origin) AS (
    SELECT card_id, card_id FROM latest
    UNION
    SELECT other, origin FROM joined JOIN ties USING (card_id) WHERE origin < other
),
members AS (SELECT card_id, min(origin) AS group_id FROM joined GROUP BY ALL)
SELECT card_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_cards,
       (SELECT count(DISTINCT batch_id) FROM needs JOIN members g USING (card_id)
        WHERE g.group_id = m.group_id AND status = 0) AS n_pending
FROM members m
