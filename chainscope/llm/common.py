"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.session import new_work_dir
from chainscope.sources.tables import table_path

#: Whitespace as the text operators see it: space, tab, newline, vertical tab,
#: form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor rereads files instead of computing
    the step again, and later plans see the table's true size.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model may learn from."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % 3 == 1


def components(links: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of the undirected ``links`` (a, b).

    A component is named after its smallest node.  Each round, every node
    takes the smallest label among its own and its neighbours', then the label
    of its label, so a chain of n nodes needs about log n rounds.  Joins start
    from written tables, so oversized join partitions of hub nodes are split
    when the query runs.
    """
    ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    ends = materialise(ends.where("a != b"), job)
    labels = materialise(
        ends.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), job
    )
    while True:
        offers = (
            ends.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = materialise(
            labels.join(offers, "node").select(
                "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")
            ),
            job,
        )
        parents = stepped.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        jumped = materialise(
            stepped.join(parents, "label").select(
                "node", F.least("label", "parent").alias("label"), "old"
            ),
            job,
        )
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null ``label``, or all if there are fewer.

    Rows are chosen by a hash of their doc_id and text, if they have one, so a rerun
    chooses the same.  The number of labels has to be small.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(1.0)
    for value, count in counts.items():
        if count > per_label:
            share = F.when(F.col(label) == value, per_label / count).otherwise(share)
    key = [c for c in ("doc_id", "text") if c in rows.columns]
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < share * (1 << 20))
