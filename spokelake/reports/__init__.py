"""The nine standard reports on trip volume, duration, stations and routes."""
