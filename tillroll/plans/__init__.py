"""Jobs that build, validate and export the warehouse in folders of Parquet tables."""
