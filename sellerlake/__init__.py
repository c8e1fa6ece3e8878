"""Marketplace-seller analytics on Spark.

The package turns a seller's landed marketplace data (funnel pages, settlement
lines, orders, sales, cards, campaigns and ad charges) into typed, deduplicated
warehouse tables and computes funnel rollups, payouts, advertising spend, VAT
lookups and daily profit and loss from them.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst plans
the whole job and nothing passes through the Spark driver.

Layout:

* ``functions``  - column expressions (product codes, month labels, parsing).
* ``sources``    - readers of landed tables and raw JSON page files.
* ``operators``  - generic relational pieces (dedup, upsert, publish, numbering).
* ``plans``      - the subject areas: funnel, settlements, orders, pnl, ads, cards.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
