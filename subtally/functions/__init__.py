"""Column expressions for calendars, measures and names."""
