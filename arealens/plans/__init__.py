"""Jobs: each reads the pipeline tables from a folder and returns its result as a DataFrame."""
