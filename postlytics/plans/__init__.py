"""Reports and audits, each a function from DataFrames to a lazy DataFrame."""
