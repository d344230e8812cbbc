SELECT run, source, any_csv FROM result_folders WHERE any_csv IS NOT NULL
