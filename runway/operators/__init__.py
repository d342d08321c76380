"""Relational operators the jobs are built from."""
