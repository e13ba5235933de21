"""DataFrame-to-DataFrame building blocks: validation, constraints, numbering, joins, SCD2."""
