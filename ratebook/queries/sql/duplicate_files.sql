SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name)
           AS original_name,
       count(*) OVER (PARTITION BY content) AS n_files,
       len(content) AS n_lines
FROM (SELECT file_name, list(DISTINCT text ORDER BY text) AS content FROM file_texts GROUP BY ALL)
JOIN (SELECT file_name, min(arrived_at) AS arrived_at FROM price_inbox GROUP BY ALL) USING (file_name)
QUALIFY n_files > 1
