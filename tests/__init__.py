"""Tests for the holderscope library."""
