"""Writers: snapshot folders, key-value stores, JDBC, catalog tables, topics, console."""
