"""Operators that prepare text corpora for language-model training.

Annotation operators preserve all input rows and columns and add their output columns. An input
column with the same name as an output column is replaced; no other names can collide. Null text is
treated as empty, duplicate rows are separate documents, and empty input produces empty output.
"""
