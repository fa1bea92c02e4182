"""Column-level helpers: calendars, row criteria, text coercion and display."""
