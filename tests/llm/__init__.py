"""Tests for the corpus operators. All texts, languages and insults used here are synthetic."""
