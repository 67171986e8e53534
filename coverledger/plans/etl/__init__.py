"""ETL jobs that maintain stored tables: incremental loads, fact tables, merges and the full run."""
