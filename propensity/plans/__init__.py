"""End-to-end jobs composed from the operators. Each public ``*_job`` function
takes a session and the folder holding the raw tables and returns a DataFrame."""
