"""Graph sources and sinks: Parquet tables, edge-list text files, generators and tables with upsert support."""
