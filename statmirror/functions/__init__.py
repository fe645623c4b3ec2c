"""Column expressions for text, numbers, timestamps, URLs, object keys and HTML."""
