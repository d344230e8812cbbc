SELECT object_key, object_key LIKE '%.csv' AS is_csv, object_key LIKE '%part-%.csv' AS is_part_csv FROM result_objects
