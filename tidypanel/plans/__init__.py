"""Chart tables, lookups and audits composed from the operators."""
