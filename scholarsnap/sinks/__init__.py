"""Sinks: versioned tables, the ledger and bulk files."""
