"""fundrisk: risk analytics for receivables funds and the invoices they buy, on Spark.

The package is a set of DataFrame functions that compose with ``df.transform``:

* ``sources``   read landed filings, archives, uploaded CSV files, JSON imports and saved
                search pages; write partitioned and published tables.
* ``functions`` column expressions: number and date parsing, clipping, bands, payer keys.
* ``operators`` reusable relational building blocks: concentration, ranks, per-group limits,
                cross filters, one-row-per-key picks.
* ``plans``     the jobs: the monthly filing refresh, the nine fund scores, receivables
                screening, and the report datasets.
* ``streaming`` incremental versions of the filing load and the assignor portfolio.
"""

__version__ = "0.1.0"
