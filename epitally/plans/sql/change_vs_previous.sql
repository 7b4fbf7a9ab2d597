SELECT * FROM region_changes
