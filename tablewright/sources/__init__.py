"""Readers and writers: tables, text and delimited files, HTML, XML, JSON and databases.

Readers of raw input return a ``ParseResult``, so rejected records are never lost. Writers never
overwrite or delete existing data.
"""
