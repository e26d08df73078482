"""Sources and sinks: the Parquet source directory, the source catalog, JDBC reads,
commit-logged versioned datasets and report bundles."""
