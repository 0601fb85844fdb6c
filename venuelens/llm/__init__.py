"""Operators that prepare documents for language-model training.

Each operator takes and returns DataFrames and reads whole texts.  A null text
counts as an empty one, extra columns are ignored unless the docstring says
that they are kept, and an empty table gives an empty result.  Rows are never
dropped, capped or sampled to escape skew.

Operators that need several passes write narrow intermediate tables to the
session's work folder, so that a lost executor never forces a long recompute.
"""
