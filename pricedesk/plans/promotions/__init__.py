"""Promotion calendars and the effect of promotions on sales."""
