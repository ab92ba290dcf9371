"""Structured Streaming versions of the landing jobs.

Each job reads a landing table as a file stream, processes every micro-batch with the same
DataFrame functions as the batch jobs, and writes the batch to a committed log or keyed table
(``sources.storage``) from ``foreachBatch``. The stream's checkpoint and the commit records
live in the shared folder, so after a stop the query restarts where it left off, and a
micro-batch replayed after a failure is recognised by its batch id and written only once.
"""
