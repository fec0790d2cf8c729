"""Column expressions for text, numbers, dates, URLs, HTML and listing metrics."""
