"""Cohort and survey operators: DataFrame -> DataFrame functions."""
