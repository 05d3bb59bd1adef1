"""Composed jobs: reports over whole tables, loads and insights."""
