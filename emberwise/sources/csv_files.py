"""CSV files with a header: reading raw policy files, and publishing tables for readers outside the cluster.

Texts survive exactly, with outer blanks, quotes, backslashes and line breaks. Null is an empty field.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.cleaning import q

EXACT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Values that a table reader takes for missing.
READER_NULLS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

POLICY_TYPES = {"policy_id": "bigint", "customer_id": "bigint", "received_at": "timestamp"}


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All columns of the files under `path` as text, named by position; an empty field is null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**EXACT, multiLine=True, enforceSchema=True, mode="FAILFAST").csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the files' first line."""
    return spark.read.options(**EXACT, multiLine=True).csv(path).columns


def scan_policy_csv(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Raw policy files: ids as integers, arrival as a UTC timestamp, every other column as text.

    Texts in READER_NULLS become null. `names` renames all columns by position; another number of names is an error.
    """
    header = csv_header(spark, path)
    if names and len(names) != len(header):
        raise ValueError(f"{len(names)} names for {len(header)} columns")
    texts = read_csv(spark, path, header)
    kept = [F.when(~q(c).isin(*READER_NULLS), q(c)).cast(POLICY_TYPES.get(c, "string")).alias(n) for c, n in zip(header, names or header)]
    return texts.select(*kept)


def write_csv(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Write to a new folder `path`, in one subfolder per value of `partition` where given. Times keep their microseconds."""
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    text = df.select(*[F.date_format(q(c), MICROSECONDS).alias(c) if c in times else q(c) for c in df.columns])
    writer = text.write.options(**EXACT, emptyValue='""', nullValue="")
    (writer.partitionBy(partition) if partition else writer).csv(path)


def publish_csv(df: DataFrame, folder: str, partition: str | None = None) -> str:
    """Publish a table as the newest edition in `folder` and return the edition's path.

    Files are complete before the edition is announced in `folder/editions`, so readers never see half of one, and a failed
    run leaves the previous edition in place. Older editions are not deleted.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/edition-{uuid.uuid4().hex}"
    write_csv(df, path, partition)
    spark.range(1).select(F.lit(path).alias("path"), F.unix_micros(F.current_timestamp()).alias("at")).coalesce(1).write.mode("append").json(f"{folder.rstrip('/')}/editions")
    return path


def newest_edition(spark: SparkSession, folder: str) -> str:
    """Path of the edition that was published last."""
    return spark.read.schema("path string, at long").json(f"{folder.rstrip('/')}/editions").agg(F.max_by("path", "at")).first()[0]


def read_edition(spark: SparkSession, folder: str, schema: str, partition: str | None = None) -> DataFrame:
    """The newest edition in `folder` with the given column types, the partition column included."""
    path, types = newest_edition(spark, folder), T.StructType.fromDDL(schema)
    stored = spark.read.schema(", ".join(f"`{f.name}` string" for f in types.fields if f.name != partition) + (f", `{partition}` string" if partition else ""))
    texts = stored.options(**EXACT, multiLine=True, mode="FAILFAST").csv(path)
    return texts.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in types.fields])
