"""Column expressions: JSON field coercion and gap statistics."""
