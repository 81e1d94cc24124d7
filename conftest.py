"""Puts the repository root on the import path so the tests find the package from any working directory."""
