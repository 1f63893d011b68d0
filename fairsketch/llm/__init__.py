"""Operators that prepare documents for training language models.

Each module holds one operator and the job that applies it to a folder of tables:
de-duplication of documents and passages, removal of benchmark leaks, quality rules and
scores, scans for secrets and licence notices, token counts, packing and WARC archives.
"""
