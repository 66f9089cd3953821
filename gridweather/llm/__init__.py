"""Operators that turn a raw text corpus into training data. See this package's README.md for a list."""
