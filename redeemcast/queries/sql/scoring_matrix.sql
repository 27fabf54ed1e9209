SELECT * EXCLUDE (fold, label_start, merchant_id, received_on, label)
FROM packed_matrices
WHERE fold = 'test'
