"""Ingest JSON rate documents into Parquet chunks and control tables.

An ingest (`run`) has two kinds of steps. A file's plan step deletes its existing rows and writes its
headers, references and range plan. Its range steps (`ranges`) write the chunks, batching many ranges
into one atomic write. Each step is logged (`log`) before it starts and after it completes, so a
restart (`resume`) can determine what to reprocess from the stored tables (`store`) alone.
"""
