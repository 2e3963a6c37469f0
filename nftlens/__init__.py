"""nftlens: NFT sales and wallet analytics on Spark.

The package turns landed marketplace asset records, recorded price and
balance lookups and an hourly ETH/USD feed into USD-valued sales, wallet
balances, collection statistics and ownership histories.  Every job is a
composition of DataFrame operators, so Catalyst plans the work and it
scales with the cluster.

Layout:

* ``functions``  - column expressions (parsing, scaling, formatting)
* ``sources``    - table readers, response envelopes, the lake layout,
                   the marketplace data source
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - whole jobs taking ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
