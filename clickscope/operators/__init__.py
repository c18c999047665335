"""Relational operators over click logs, each a DataFrame-to-DataFrame function."""
