"""zonelake: a Spark-native three-zone case data lake (raw -> trusted -> refined).

The package turns delivered case files and stamped snapshots of a municipality
table into a cleaned, enriched trusted table and a set of refined summaries,
using only Spark DataFrame / SQL / Structured Streaming operators.

Layout:
    functions/  Column-level rules (lenient parsing, cleaning, CSV splitting).
    sources/    Readers: tables, CSV deliveries, snapshot folders, JDBC, file listings.
    sinks/      Writers: Parquet overwrite, stamped snapshots, JSON exports, catalog.
    operators/  Reusable DataFrame operators (enrichment, latest-per-key, series).
    plans/      End-to-end jobs built from the operators.
    streaming/  Structured Streaming versions of the trusted build and summaries.
"""

__version__ = "0.1.0"
