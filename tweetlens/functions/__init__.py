"""Column expressions for the text and time rules shared by every job."""
