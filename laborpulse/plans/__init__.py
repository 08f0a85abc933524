"""The survey analyses, each a function of DataFrames returning a DataFrame.

Reference SQL beside an analysis states the same result in plain SQL over
tables named survey_records, survey_lines, provinces, cantons and months;
the tests run it in DuckDB and compare.
"""
