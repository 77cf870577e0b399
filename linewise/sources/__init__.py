"""Reading and writing: tables with declared schemas, text folders, text sinks.

``tables`` reads the input tables, ``text_files`` reads folders of text
files (with file-wide line numbers), ``text_sink`` writes text outputs,
``inline`` builds small literal collections, ``paths`` picks run folders on
shared storage and ``attempts`` gives retried work write-once folders.
"""
