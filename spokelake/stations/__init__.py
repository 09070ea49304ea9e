"""Stations and routes, derived entirely from trips because the source has no station table."""
