"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. Documents have ``doc_id`` and ``text``
columns, plus ``lang`` and ``source`` where an operator requires them. IDs may be duplicated or
null. Other columns pass through, unless an output column of the same name overwrites them.

Nothing else in the library imports this package.
"""
