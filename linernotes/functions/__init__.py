"""Column expressions for the text, date, CSV and JSON formats that the jobs exchange."""
