"""Composed jobs: whole plans from input tables to reported tables."""
