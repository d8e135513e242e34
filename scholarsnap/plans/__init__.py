"""Plans: entity cleaners, the load job, lookups and audits."""
