WITH mismatching AS (
    SELECT * FROM price_lines
    SEMI JOIN (
        SELECT batch_id, service, destination
        FROM price_lines JOIN covers USING (service, destination)
        WHERE card_version = 0 AND param_value <> price::DOUBLE
    ) USING (batch_id, service, destination)
)
SELECT batch_id, count(DISTINCT (service, destination)) FILTER (service IS NOT NULL) AS n_keys,
       count(service) FILTER (l.status IS NULL) AS n_flagged
FROM price_batches b LEFT JOIN mismatching l USING (batch_id)
WHERE b.status IN (0, 2)
GROUP BY ALL
