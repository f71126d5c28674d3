"""Where rows come from and go to: the landing tables, CSV files and their
folder listing, batch-partitioned Parquet tables, and JDBC databases."""
