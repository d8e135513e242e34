"""Sources: snapshot tables, file listings, JSON lines and merged IDs."""
