"""Tests for the corpus operators. All texts are synthetic."""
