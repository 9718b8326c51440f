SELECT CASE WHEN effective_at < TIMESTAMP '2025-07-01' THEN strftime(effective_at, '%Y-%m')
            WHEN effective_at IS NOT NULL THEN 'later'
            ELSE 'undated' END AS period_name,
       count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       sum(price)::DECIMAL(28, 4) AS price_sum
FROM price_lines LEFT JOIN price_batches USING (batch_id)
GROUP BY ALL
