"""Column expressions: text tokens and their validity rules, UTC calendar periods, plain decimal text."""
