"""Tests for the obsflow library."""
