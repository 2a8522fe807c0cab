"""Benchmark passages in training documents, found through a positional inverted index.

The index stores where each benchmark term stands in the documents. A benchmark
phrase is looked up from its rarest terms: their position lists are shifted by
the terms' places in the phrase and intersected, and what is left is checked
against the lists of all its other terms. Passages with changed words are found by
proximity: most words of a phrase within a short span, again from its rarest terms.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.common import sized, stored
from revload.sources.layers import cut_lineage

#: Everything between words: ASCII characters other than digits and lower-case letters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A text's end is indexed under this term; no word can equal it.
TEXT_END = "\u0000"


def words(text: Column) -> Column:
    """Words of a text, A-Z in lower case; none for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, GAP), ""), F.array().cast("array<string>"))


def phrases(benchmark: DataFrame, length: int) -> DataFrame:
    """Distinct runs of ``length`` words in ``benchmark`` with the items that hold them.

    An item with fewer words is one phrase; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    found = (items.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
             .groupBy(F.slice("words", F.col("start"), length).alias("phrase_words"))
             .agg(F.collect_set("item_id").alias("items")))
    return cut_lineage(found.withColumn("phrase", F.monotonically_increasing_id()))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of ``terms`` (``word``, ``term``): text, term and position, stored.

    A text is named by hashes of its ``doc_id`` and of itself (``doc``, ``mark``).
    Its end has a posting of its own with term -1, which also carries the ``doc_id``.
    """
    ends = docs.sparkSession.createDataFrame([(TEXT_END, -1)], "word string, term long")
    tokens = docs.select("doc_id", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("mark"),
                         F.posexplode(F.concat(words(F.col("text")), F.array(F.lit(TEXT_END)))).alias("pos", "word"))
    postings = tokens.join(sized(cut_lineage(terms.unionByName(ends))), "word")
    return stored(postings.select("doc", "mark", "term", "pos", F.when(F.col("term") < 0, F.col("doc_id")).alias("doc_id")),
                  "postings")


def phrase_matches(index: DataFrame, phrase_terms: DataFrame) -> DataFrame:
    """Where phrases occur: ``doc``, ``mark``, ``phrase``, ``start`` and ``length``, each once.

    ``phrase_terms`` has a row for every word of a phrase: ``phrase``, ``length``,
    ``offset`` and ``term``.
    """
    postings = index.where("term >= 0")
    common = sized(cut_lineage(postings.groupBy("term").count()))
    rarity = Window.partitionBy("phrase").orderBy("count", "offset")
    ranked = cut_lineage(phrase_terms.join(common, "term").withColumn("rarity", F.row_number().over(rarity)))
    place = ["doc", "mark", "phrase", "start"]

    def shifted(rank: int) -> DataFrame:
        """The list of each phrase's ``rank``-th rarest term, as starts of the phrase."""
        wanted = sized(ranked.where(F.col("rarity") == rank).select("term", "phrase", "offset", "length"))
        return postings.join(wanted, "term").select(
            "doc", "mark", "phrase", (F.col("pos") - F.col("offset")).alias("start"), "length").where("start >= 0")

    rarest = shifted(1)
    found = cut_lineage(rarest.where("length = 1").unionByName(
        rarest.where("length > 1").join(shifted(2).drop("length"), place, "left_semi")).distinct())
    others = ranked.where("rarity > 2").select("phrase", "offset", "term")
    expected = (found.where("length > 2").join(sized(others), "phrase")
                .withColumn("pos", F.col("start") + F.col("offset")))
    held = postings.join(sized(found.select("doc", "mark").distinct()), ["doc", "mark"], "left_semi")
    whole = (expected.join(held, ["doc", "mark", "pos", "term"])
             .groupBy(*place, "length").agg(F.countDistinct("offset").alias("held"))
             .where("held = length - 2").drop("held"))
    return found.where("length <= 2").unionByName(whole)


class Indexed(NamedTuple):
    """Phrases of a benchmark, a row for every word of them, and the documents' postings of these words."""

    phrases: DataFrame
    phrase_terms: DataFrame
    postings: DataFrame


def index_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> Indexed:
    """What both ``contamination`` and ``proximity`` search; pass it to them, with the same ``length``, to build it once."""
    known = phrases(benchmark, length)
    spelled = known.select("phrase", F.size("phrase_words").cast("long").alias("length"), F.posexplode("phrase_words").alias("offset", "word"))
    terms = cut_lineage(spelled.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    return Indexed(known, spelled.join(terms, "word").drop("word"), build_index(docs, terms))


def proximity(docs: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 3, share: float = 0.8,
              indexed: Indexed | None = None) -> DataFrame:
    """Where documents hold most words of a benchmark phrase close together, in any order.

    Returns ``doc_id``, ``mark`` (a hash of the text), ``item_id``, ``first_word``, ``end_word`` and ``n_held``
    for spans of at most ``slack`` words more than the phrase that hold ``share`` of its words
    or more. Exact matches are among them. Rows that repeat a document add nothing.
    """
    known, phrase_terms, index = indexed or index_benchmark(docs, benchmark, length)
    postings = index.where("term >= 0").select("doc", "mark", "term", "pos").distinct()
    common = sized(cut_lineage(postings.groupBy("term").count()))
    rarity = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "offset")
    needed = F.ceil(F.col("length") * F.lit(share) - 1e-9)
    ranked = cut_lineage(phrase_terms.join(common, "term", "left").withColumn("rarity", F.row_number().over(rarity)).withColumn("needed", needed))
    # If so few words may be missing, one of the rarest is there.
    rare = sized(cut_lineage(ranked.where("rarity <= length - needed + 1").select("phrase", "length", "needed", "term").distinct()))
    width, step = F.col("length") + slack, length + slack
    seeds = postings.join(rare, "term").select("doc", "mark", "phrase", "needed", width.alias("width"), F.col("pos").alias("seed")).distinct()
    around = seeds.withColumn("part", F.explode(F.expr(f"sequence(seed div {step} - 1, seed div {step} + 1)")))
    times = cut_lineage(ranked.groupBy("phrase", "term").agg(F.count("*").alias("times")))
    held = (around.join(postings.withColumn("part", F.expr(f"pos div {step}")), ["doc", "mark", "part"]).where("abs(pos - seed) < width")
            .join(sized(times), ["phrase", "term"])
            .groupBy("doc", "mark", "phrase", "needed", "width", "seed").agg(F.collect_list(F.struct("pos", "term", "times")).alias("held"))
            .where("size(held) >= needed"))
    # For every span that begins at a held word and reaches the seed: how many words of the phrase it has.
    inside = "filter(held, h -> h.pos >= x.pos and h.pos < x.pos + width)"
    count = (f"aggregate(array_distinct(transform({inside}, h -> struct(h.term, h.times))), 0L, "
             f"(n, t) -> n + least(t.times, size(filter({inside}, h -> h.term = t.term))))")
    best = held.withColumn("best", F.expr(
        f"array_max(transform(filter(held, x -> x.pos <= seed), x -> struct({count} as n_held, x.pos as start, array_max(transform({inside}, h -> h.pos)) + 1 as end)))"))
    names = index.where("term < 0").select("doc", "mark", "doc_id").distinct()
    return (best.where("best.n_held >= needed").select("doc", "mark", "phrase", "best.*").distinct()
            .join(known.select("phrase", F.explode("items").alias("item_id")), "phrase").join(names, ["doc", "mark"])
            .groupBy("doc_id", "mark", "item_id", F.col("start").alias("first_word"), F.col("end").alias("end_word")).agg(F.max("n_held").alias("n_held")))


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, indexed: Indexed | None = None) -> DataFrame:
    """For every document, how many of its words stand in benchmark phrases of ``length`` words.

    Returns ``doc_id``, ``mark`` (a hash of the text), ``n_words``, ``n_hit``, ``n_items`` (benchmark items with a phrase
    in the document), ``items`` (their ids as text, sorted) and ``contaminated``. Texts
    that are null or hold no word have no hits. Repeated rows each get their row, and
    rows with the same ``doc_id`` are told apart by their text. Other columns are ignored.
    """
    known, phrase_terms, index = indexed or index_benchmark(docs, benchmark, length)
    matches = cut_lineage(phrase_matches(index, phrase_terms))

    items = (matches.select("doc", "mark", "phrase").distinct()
             .join(sized(known.select("phrase", "items")), "phrase")
             .groupBy("doc", "mark").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    # Words covered by the matches, which may overlap: walk over them in order.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("to"))
    covered = F.aggregate("spans", zero, lambda done, s: F.struct(
        (done["hit"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["to"]))).alias("hit"),
        F.greatest(done["to"], s["end"]).alias("to")), lambda done: done["hit"])
    hits = matches.groupBy("doc", "mark").agg(spans.alias("spans")).select("doc", "mark", covered.alias("n_hit"))
    return (index.where("term < 0").select("doc", "mark", "doc_id", F.col("pos").cast("long").alias("n_words"))
            .join(hits.join(items, ["doc", "mark"]), ["doc", "mark"], "left")
            .select("doc_id", "mark", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
