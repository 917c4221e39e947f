"""Text corpus preprocessing for language model training.

Each module implements one operator, and ``queries`` applies them to a directory of tables. Nothing
else in the library depends on this package.

Throughout the package, words are delimited by ASCII whitespace and null text is treated as empty.
Operators that compare documents require integer ids. They skip rows with a null id and treat rows
that share an id as duplicates of the same document.
"""
