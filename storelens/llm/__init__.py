"""Operators that prepare text for training language models.

Each operator takes DataFrames and reads only the columns it specifies, so other columns may have any name.
Filtering functions such as ``drop_*`` return rows of their input; the others define their own output schema.
``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
