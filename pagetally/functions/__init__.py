"""Column expressions for dump parsing, timestamps and title filters."""
