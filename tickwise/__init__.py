"""tickwise: daily equity-quote analytics on Spark.

The package turns landed vendor quote slices into a clean, consolidated quote
table and answers the market questions asked of it every day: how many
instruments rose, fell or stayed flat (breadth) and how much was traded, for
the whole market, the index members, each industry and each board; which
instruments closed at their upper price limit, broke it, or strung limit-ups
together; and how complete and consistent the landed history is.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark's own column functions, so Catalyst can push filters to the Parquet
scan, prune columns and fuse stages.  Jobs that write files live in
``tickwise.plans``; streaming variants live in ``tickwise.streaming``.
"""

__version__ = "0.2.0"
