SELECT * EXCLUDE (fold, label_start) FROM flat_matrices WHERE fold = 'train'
