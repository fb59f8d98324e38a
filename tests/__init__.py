"""Tests for the riskframe library."""
