"""Apply the machine learning stages to the feature table.

These functions expect a materialized feature table because they scan it several times.
"""
