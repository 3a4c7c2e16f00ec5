"""Writers for table overwrites, appends and merges, date partitions and dated CSV."""
