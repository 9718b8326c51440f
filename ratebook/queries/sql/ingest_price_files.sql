SELECT file_name,
       greatest(0, (SELECT max(batch_id) FROM price_batches), (SELECT max(batch_id) FROM price_lines))
           + row_number() OVER (ORDER BY loaded_at, file_name) AS batch_id,
       loaded_at,
       try_strptime(regexp_extract(file_name, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS effective_at,
       (SELECT count(*) - count(reason) FROM parsed p WHERE p.file_name = f.file_name) AS n_staged,
       (SELECT count(reason) FROM parsed p WHERE p.file_name = f.file_name) AS n_rejected
FROM (SELECT file_name, min(arrived_at) AS loaded_at FROM price_inbox GROUP BY ALL) f
ANTI JOIN price_batches USING (file_name)
