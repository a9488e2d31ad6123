"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame and its input column names, and returns the same rows with result
columns added. Unless its docstring says otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- texts are processed whole, so each text must fit in a task's memory;
- other columns pass through, but a column with the same name as a result column is overwritten;
- empty input produces empty output.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so losing an executor only
reruns its active tasks. ``plans`` binds the operators to a directory of tables.
"""
