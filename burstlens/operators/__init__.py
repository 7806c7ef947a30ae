"""Operators: DataFrame -> DataFrame transformations over incident rows."""
