"""Column expressions for numbers, calendars, windows and JSON. None of them starts a job."""
