"""Operators for preparing large text corpora: measuring, filtering, de-duplicating and mixing documents."""
