SELECT run, source, csv_files, any_csv, part_csv FROM result_folders
