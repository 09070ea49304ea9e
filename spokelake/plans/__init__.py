"""Batch jobs that load and maintain the trip dataset."""
