"""Funnel operators: each takes and returns DataFrames and covers all cohorts."""
