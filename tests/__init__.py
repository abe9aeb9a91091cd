"""Tests for the workflow audit."""
