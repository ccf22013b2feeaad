"""qaclust: question-and-answer community dumps on Spark.

Two jobs, both written with the DataFrame API:

* ingestion - line-per-record XML dumps (users, posts, votes, comments,
  badges, post history, post links) become typed tables, with malformed and
  undatable lines kept aside in a quarantine table;
* clustering - Lloyd's k-means over per-user (or per-post) activity features,
  with reproducible hash seeding, restarts on empty clusters, a per-iteration
  trace, resumable state and labelled text / table output.

Sub-packages:

``sources``    dump specs and line readers
``functions``  column expressions (XML lexing, casts, vectors, distances)
``operators``  DataFrame-in / DataFrame-out building blocks
``plans``      end-to-end jobs, one function per named query
``streaming``  Structured Streaming ingestion and scoring
"""

__version__ = "0.1.0"
