"""Readers and writers at the edges of the jobs: landing mail, tables, staged CSV."""
