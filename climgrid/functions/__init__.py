"""Column expressions: calendars, coordinates, value decoding and names."""
