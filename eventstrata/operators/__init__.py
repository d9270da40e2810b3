"""DataFrame operators: validation, medallion models, data tests, audits and run reports."""
