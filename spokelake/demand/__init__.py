"""System-wide demand analyses: trends over time, rider mix and trip duration."""
