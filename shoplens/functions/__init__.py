"""Column helpers: calendars, seeded hash numbers and number formatting."""
