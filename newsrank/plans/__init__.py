"""End-to-end jobs.  Each function takes input DataFrames (and parameters)
and returns a result DataFrame; ``newsrank.jobs`` binds them to table
folders."""
