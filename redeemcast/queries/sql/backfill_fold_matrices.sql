SELECT * EXCLUDE (fold, merchant_id, received_on)
FROM packed_matrices
WHERE fold LIKE 'backfill%'
