"""Column-level building blocks: the post schema, payload reading, tokens and time keys."""
