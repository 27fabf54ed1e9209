SELECT * FROM score_with_saved_trees
