"""wharf: a Spark-native arrivals warehouse.

Raw CSV exports (arrival records, country/port/state lookups, city temperatures,
city demographics, airports) are staged as Parquet, registered as catalog tables,
and turned into one arrival fact and six dimensions.  Around that core sit
analytic, data-quality, streaming and approximate jobs over the same tables.

Layout:
    functions/  column expressions (date decoding, casts, calendar parts, labels)
    operators/  reusable DataFrame -> DataFrame steps (renames, pivots, ranking,
                lookups, regression)
    sources/    CSV and Parquet readers/writers and the raw-file manifest
    catalog/    table registration, safe table replacement, parameterised SQL
    plans/      the table builds and the queries built from them
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "sources", "catalog", "plans", "streaming"]
