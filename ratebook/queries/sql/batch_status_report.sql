SELECT coalesce(strftime(loaded_at, '%Y-%m'), 'unknown') AS load_month,
       CASE coalesce(b.status, 60)
           WHEN 0 THEN 'pending' WHEN 2 THEN 'validated' WHEN 10 THEN 'unmapped'
           WHEN 20 THEN 'backdated' WHEN 30 THEN 'draft_differs' WHEN 40 THEN 'two_prices'
           WHEN 50 THEN 'no_draft' WHEN 60 THEN 'no_card' WHEN 100 THEN 'published'
           ELSE 'other' END AS status_label,
       count(DISTINCT batch_id) AS n_batches, count(service) AS n_lines,
       count(*) FILTER (l.status <> 2) AS n_flagged
FROM price_batches b LEFT JOIN price_lines l USING (batch_id)
GROUP BY ALL
