"""Tests for the duebook package."""
