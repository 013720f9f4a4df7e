"""Jobs: compositions of operators that write, publish, check and export tables."""
