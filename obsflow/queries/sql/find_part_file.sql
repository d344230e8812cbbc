SELECT run, source, part_csv FROM result_folders WHERE part_csv IS NOT NULL
