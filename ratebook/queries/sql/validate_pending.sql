WITH faults AS (
    SELECT batch_id, 10 AS code, service, destination FROM unmapped
    UNION
    SELECT batch_id, 40, service, destination
    FROM price_lines NATURAL JOIN mapping NATURAL JOIN target_conflicts
),
first_faults AS (
    SELECT batch_id, code, count(*) AS n_keys FROM faults GROUP BY batch_id, code
    QUALIFY code = min(code) OVER (PARTITION BY batch_id)
)
SELECT batch_id, coalesce(code, 2) AS status,
       (SELECT count(*) FROM price_lines l WHERE l.batch_id = b.batch_id) AS n_lines,
       coalesce(n_keys, 0) AS n_bad_keys
FROM pending b LEFT JOIN first_faults USING (batch_id)
