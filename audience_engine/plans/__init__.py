"""Jobs: compositions of operators that read tables from a folder."""
