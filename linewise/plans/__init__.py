"""End-to-end batch jobs over the input tables.

``dept`` (department record lines), ``tokens`` (free-text lines),
``readings`` (means and sums), ``numbers`` (integers and score lines),
``exports`` (text exports), ``files`` (jobs starting from text folders),
``merge`` (a count table merged batch by batch) and ``publish`` (storing a
result once and deriving its text output).  ``sql`` holds DuckDB SQL that
states what each batch job returns.
"""
