"""Column -> Column helpers: text, geometry and sentiment."""
