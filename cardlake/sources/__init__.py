"""Sources and sinks: raw tables, the snapshot table store, catalog tables, JSON array files,
the loan feed parser, HTTP feed fetching and JDBC."""
