"""Tests for the corpus operators. All texts, pages, URLs and insults are synthetic."""
