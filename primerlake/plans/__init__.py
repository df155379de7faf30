"""Lazy DataFrame plans that derive the Silver and Gold tables from the raw tables.

Plans do not write data. `primerlake.jobs` validates and writes their output, and
`primerlake.reports` queries them.
"""
