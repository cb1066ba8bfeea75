"""The season analyses, one DataFrame function each."""
