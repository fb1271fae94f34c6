"""Writers: per-app JSON snapshots, catalog tables and JDBC tables."""
