"""tidewater: Spark-native cleaning, deduplication and reporting jobs.

The package turns messy landed data (COVID daily reports, web-shop invoice
lines, scraped tweets, a song catalogue and a message bus of song mentions)
into clean tables and deterministic reports, using only the DataFrame, SQL
and Structured Streaming APIs so that Catalyst and adaptive execution plan
the work on any cluster size.

Layout:
    functions/  column expressions (text cleaning, strict parsing)
    operators/  DataFrame building blocks (dedupe, ranking, match counts, pairs, graphs)
    sources/    file and catalog readers and writers, message-bus sources
    streaming/  Structured Streaming jobs over message streams
    plans/      the end-to-end jobs and reports, one module per domain
"""

__version__ = "0.1.0"
