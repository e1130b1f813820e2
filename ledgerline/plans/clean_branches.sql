SELECT * FROM clean_branches
