"""epistle: e-mail archive analytics as Spark DataFrame jobs.

The package reads an archive of raw RFC 5322 messages, turns it into a typed
messages table, and answers two questions about it: when mail is sent (by day,
weekday, hour and month) and what it is about (the most frequent noun stems).
Every stage is a DataFrame -> DataFrame or Column -> Column function, so the
text and calendar operators also work on any table with a text or timestamp
column.

Sub-packages:

- ``epistle.sources``   reading the archive, settings files and tables; writing reports
- ``epistle.functions`` Column expressions: calendar keys, MIME parsing, tokens, Porter stems
- ``epistle.operators`` DataFrame operators: messages, counts, rankings, text, tagging
- ``epistle.plans``     end-to-end jobs (word job, date job, change merge) and their entry points
- ``epistle.streaming`` Structured Streaming versions of ingest, counts and change merge
"""

__version__ = "0.1.0"
