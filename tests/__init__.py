"""Tests for the wayledger library."""
