"""Tests for the corpus operators, mostly against pure Python reference implementations."""
