"""Readers for raw inputs and typed staging."""
