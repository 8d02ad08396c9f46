"""Column-level building blocks: parsing, formatting, search matching, periods and text."""
