"""ledgerflow: daily billing analytics on Apache Spark.

Turns receivable activity, refunds, write-offs, bills and partner payouts
into a general-ledger-coded line-item fact table, with control totals,
explained rejects and next-day retry of rejected rows.  Every stage is a
plain function from DataFrames to DataFrames built on Spark's own
operators, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
