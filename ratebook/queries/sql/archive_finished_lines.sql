WITH finished AS (SELECT batch_id FROM price_batches WHERE (status IN (0, 2)) IS NOT TRUE)
SELECT 'live' AS stored_in, * FROM price_lines ANTI JOIN finished USING (batch_id)
UNION ALL
SELECT 'history', * FROM price_lines SEMI JOIN finished USING (batch_id)
QUALIFY row_number() OVER (
    PARTITION BY batch_id, service, destination ORDER BY price DESC NULLS LAST, status DESC NULLS LAST
) = 1
