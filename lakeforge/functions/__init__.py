"""Column expressions: calendar buckets, text predicates, seeded draws."""
