"""Jobs: each reads the loan tables below a folder and returns a result DataFrame."""
