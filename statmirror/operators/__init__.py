"""DataFrame transformations with no side effects on stores, state or reports."""
