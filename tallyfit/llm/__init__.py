"""Text corpus preprocessing for language-model training.

The rest of the library does not depend on this package. Operators that process each text
independently are column functions, so they add no shuffle and cause no column name collisions. The
others take DataFrames, read only the columns they specify, and ignore the rest.
"""
