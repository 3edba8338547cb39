"""Composed jobs: cleaning the raw extract, building the star schema, reports and publishing."""
