"""Readers for survey tables, lookups, delivered TSV files and raw lines."""

from laborpulse.sources.tables import (
    read_cantons,
    read_lookup_tsv,
    read_months,
    read_provinces,
    read_survey,
    read_survey_lines,
    read_table,
    read_tsv,
)

__all__ = [
    "read_cantons",
    "read_lookup_tsv",
    "read_months",
    "read_provinces",
    "read_survey",
    "read_survey_lines",
    "read_table",
    "read_tsv",
]
