"""File sinks: CSV exports with a leading row index, as spreadsheet users expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_csv(indexed: DataFrame, path: str, index_col: str = "row_index") -> str:
    """Write ``indexed`` as UTF-8 CSV in ``index_col`` order, with a header whose first
    field is empty (the index column), nulls as empty fields; return ``path``, which must not exist yet.

    The rows are range-partitioned on the index, so part file ``k`` holds the ``k``-th
    slice of the order and the writing is spread over tasks; reading the part files in
    name order gives the rows in index order. Each part repeats the header line.
    """
    ordered = indexed.repartitionByRange(index_col).sortWithinPartitions(index_col)
    # As text, a time shows a fraction of a second only where it has one.
    times = {f.name: F.col(f.name).cast("string") for f in ordered.schema if f.dataType.typeName().startswith("timestamp")}
    ordered = ordered.withColumns(times).withColumnRenamed(index_col, "")
    (ordered.write
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
    return path


def read_csv(spark, path: str, schema: str, null_value: str = "NA", header: bool = True, **options):
    """Read CSV files with a header into the declared ``schema``.

    ``null_value`` is the text that stands for a missing cell ('NA' in files written by
    R); an empty field is also read as null. Types are never inferred, so a column's
    type does not depend on which rows happen to be sampled. ``options`` are further reader
    options, such as ``multiLine`` for cells with line breaks.
    """
    return (spark.read.schema(schema)
                 .option("header", header)
                 .option("nullValue", null_value)
                 .option("emptyValue", None)
                 .option("mode", "PERMISSIVE")
                 .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                 .option("dateFormat", "yyyy-MM-dd")
                 .options(**options)
                 .csv(path))
