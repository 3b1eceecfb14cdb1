"""Star schema table definitions, loading and maintenance."""
