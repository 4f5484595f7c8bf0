"""Jobs that ingest source files into stored tables and keep those tables up to date."""
