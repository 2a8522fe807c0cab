"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, folder), where ``folder`` holds the benchmark
table, and returns a DataFrame; ``run`` stores every stage's result before the
next one starts, so a lost executor never sends the work back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.llm.common import only_listed, stored, without_listed
from revload.llm.decontamination import contamination
from revload.llm.mixing import mix_to_weights
from revload.llm.near_duplicates import near_duplicates
from revload.llm.quality import keep_good
from revload.llm.queries import mixture_tree
from revload.llm.sharding import shuffle_into_shards
from revload.sources.layers import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and short texts don't. Repeated rows are judged alike."""
    return keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near-duplicates; null and empty texts are one class."""
    # Ids may be null or repeated, so a document is named by its id and text together; those with an id come first.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("mark"))
    found = cut_lineage(near_duplicates(docs.select(name.alias("doc_id"), "text"))
                        .groupBy("doc_id.doc_id", "doc_id.mark").agg(F.max("kept").alias("kept"), F.count("*").alias("count")))
    # Rows that repeat both doc_id and text are the same document; one of them stays.
    several = cut_lineage(found.where("kept and count > 1"))
    return (without_listed(docs, found.where("not kept or count > 1"))
            .unionByName(only_listed(docs, several).dropDuplicates(["doc_id", "text"])))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no ten-word passage of a benchmark item; null and empty texts have none."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without_listed(docs, cut_lineage(contamination(docs, benchmark).where("contaminated").select("doc_id", "mark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents by target weights of form, language and source; one that several epochs select comes several times.

    Null and empty texts go with the leaf they belong to, and rows that repeat an id and text are selected together.
    """
    return mix_to_weights(docs, mixture_tree()).select(*[F.col(f"`{c}`") for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows, repeated and empty ones too, in a uniform random order over 16 equal shards."""
    return shuffle_into_shards(docs, shards=16, at_rest=True)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
