"""The use and the movements of single bikes."""
