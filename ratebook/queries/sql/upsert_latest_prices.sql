SELECT service, destination, price, batch_id, effective_at,
       CASE WHEN b.status = 100 THEN 'kept'
            WHEN bool_or(b.status = 100) OVER (PARTITION BY service, destination) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM price_lines JOIN price_batches b USING (batch_id)
WHERE price IS NOT NULL AND b.status IN (0, 100)
QUALIFY row_number() OVER (
    PARTITION BY service, destination ORDER BY effective_at DESC NULLS LAST, batch_id DESC, price DESC
) = 1
