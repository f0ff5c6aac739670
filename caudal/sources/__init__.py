"""Source definitions and readers for the platform's input files and tables."""
