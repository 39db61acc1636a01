"""Column expressions: identity, tokens, hashing, hours and scores."""
