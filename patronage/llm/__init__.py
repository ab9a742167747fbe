"""Text corpus preparation for language-model training. The rest of the library does not depend on this package.

Each operator selects only the columns it documents, so extra input columns never cause name collisions. All operators
follow the row-handling rules of :func:`patronage.llm.corpus.prepare_documents`.
"""
