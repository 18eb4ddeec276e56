"""DataFrame -> DataFrame operators. Column names and lookups are arguments."""
