SELECT * EXCLUDE (label_start, merchant_id, received_on)
FROM packed_matrices
WHERE fold IN ('train', 'validate')
