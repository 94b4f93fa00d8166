"""End-to-end jobs over a recording store, each returning a DataFrame."""
