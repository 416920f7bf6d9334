"""Writers: published CSV reports, year-partitioned tables and checked appends."""
