WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
  FROM split
), windows AS (
  SELECT doc_id, place, word, if(place + 13 <= n_words, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING), NULL) AS passage
  FROM placed
), copies AS (
  SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_copy
  FROM windows
), kept AS (
  SELECT doc_id, place, word FROM copies
  QUALIFY NOT bool_or(is_copy) OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
), rests AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (doc_id)
