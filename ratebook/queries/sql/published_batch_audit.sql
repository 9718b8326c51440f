WITH published AS (SELECT batch_id, effective_at FROM price_batches WHERE status = 100),
lines AS (
    SELECT DISTINCT batch_id, effective_at, service, destination, price
    FROM published JOIN price_lines USING (batch_id)
    WHERE price IS NOT NULL
),
found AS (
    SELECT batch_id, service, destination, price,
           bool_and(param_value IS NOT DISTINCT FROM price::DOUBLE) AS stands
    FROM lines JOIN covers c USING (service, destination)
    WHERE c.card_version = (SELECT max(h.card_version) FROM headers h
                            WHERE h.card_id = c.card_id AND h.valid_from <= effective_at)
    GROUP BY ALL
)
SELECT batch_id, count(*) FILTER (stands) AS n_matching, count(*) FILTER (NOT stands) AS n_differing,
       count(price) - count(stands) AS n_missing
FROM published
LEFT JOIN lines USING (batch_id)
LEFT JOIN found USING (batch_id, service, destination, price)
GROUP BY ALL
