"""Reusable DataFrame patterns that keep jobs distributed when the data is large and skewed."""
