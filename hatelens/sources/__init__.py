"""Readers for the tables the jobs consume."""
