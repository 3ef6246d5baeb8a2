"""Composed jobs: the incident pipeline and the queries built on it."""
