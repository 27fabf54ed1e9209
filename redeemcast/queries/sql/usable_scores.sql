SELECT * FROM holdout_scores WHERE label IN (0, 1) AND isfinite(prob)
