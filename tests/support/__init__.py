"""Helpers for building test inputs and comparing results."""
