"""Tests for the secondcart library."""
