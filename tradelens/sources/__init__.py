"""Table schemas, plus readers and writers for files, catalog tables and database tables."""
