SELECT run, source, any_csv IS NULL AS stops_reconciliation FROM result_folders WHERE part_csv IS NULL
