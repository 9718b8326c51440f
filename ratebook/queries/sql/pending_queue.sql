SELECT batch_id, row_number() OVER (ORDER BY effective_at NULLS LAST, batch_id) AS queue_position,
       file_name, effective_at,
       (SELECT count(*) FROM price_lines l WHERE l.batch_id = b.batch_id) AS n_lines
FROM pending b
