SELECT batch_id, service, destination, price, coalesce(status, 40) AS status, n_targets
FROM pending_lines
NATURAL JOIN (
    SELECT batch_id, service, destination, count(*) AS n_targets
    FROM mapping NATURAL JOIN target_conflicts
    GROUP BY ALL
)
