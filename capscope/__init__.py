"""capscope: Spark analytics over database-server diagnostic captures.

A *capture* is one collection run on one server: traced batches, sampled
requests and their waits, trace events, missing-index advice, database and
server configuration, availability-group state, memory-status logs and a
catalog inventory.  Every table carries ``capture_id``; the operators in
``capscope.operators`` are plain DataFrame-to-DataFrame functions that work on
many captures at once, and ``capscope.plans`` wires them into jobs that read
a folder of capture tables.
"""

__version__ = "0.1.0"
