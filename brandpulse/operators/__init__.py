"""Operators: DataFrame -> DataFrame steps of the reports."""
