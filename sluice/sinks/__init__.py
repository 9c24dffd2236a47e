"""Writers: tab-separated landing files and partitioned Parquet."""
