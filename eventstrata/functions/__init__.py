"""Column expressions: strict timestamps, raw keys, identifiers, normal forms, fingerprints."""
