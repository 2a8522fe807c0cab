"""Near-duplicate documents by BagMinHash signatures.

Equal texts are folded first. Bands of the signatures then bring similar texts
together, and their bags of shingles are compared exactly. A text meets the
others of its most crowded band first, which settles most groups of copies; only
bands that still hold different classes are compared in full. Within a band, texts
that already belong to the class of its most central text need no comparison of
their own, so a group of thousands of copies takes far fewer than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.llm.bagminhash import signatures, weighted_shingles
from revload.llm.common import sized, stored
from revload.sources.layers import cut_lineage

#: Texts of similarity 0.8 meet in one of 24 bands of 4 places but for 3 in a million.
BANDS, ROWS = 24, 4
PLACES = BANDS * ROWS
SIMILARITY = 0.8
#: Bytes of text of one band that are compared in one piece.
BLOCK_BYTES = 8 << 20
#: Texts of a larger band that all of its pieces are compared with first.
HEADS = 4
#: Texts for which signatures are computed at a time.
TEXTS_AT_ONCE = 256


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            rows = signatures([t or "" for t in batch.column(3).to_pylist()], PLACES)
            signature = pa.ListArray.from_arrays(pa.array(range(0, rows.size + 1, PLACES), pa.int32()), pa.array(rows.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], signature], ["doc_id", "mark", "mark2", "signature"])


def _links(group: pa.Table) -> pa.Table:
    """Links that join different classes of the texts in ``group``; enough of them, not all."""
    nodes, classes = (group[c].to_numpy().copy() for c in ("node", "class"))
    owner, element, times = weighted_shingles(group["text"].to_pylist())
    # A shingle that occurs three times makes three elements, so that bags compare as sets.
    copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner, element = np.repeat(owner, times), np.repeat(element, times)
    keys = np.rec.fromarrays([element, copy])
    _, element, frequency = np.unique(keys, return_inverse=True, return_counts=True)
    sizes = np.bincount(owner, minlength=len(nodes))
    central = np.bincount(owner, frequency[element], len(nodes)) / np.maximum(sizes, 1)
    starts, left, right, main = np.searchsorted(owner, np.arange(len(nodes) + 1)), [], [], None
    for x in np.argsort(-central, kind="stable"):
        if main is not None and classes[x] == classes[main]:
            continue
        held = np.zeros(len(frequency), bool)
        held[element[starts[x]:starts[x + 1]]] = True
        shared = np.bincount(owner, held[element], len(nodes))
        alike = shared >= SIMILARITY * (sizes + sizes[x] - shared)
        for y in np.flatnonzero(alike):
            if classes[y] != classes[x]:
                left.append(nodes[x])
                right.append(nodes[y])
                classes[classes == classes[y]] = classes[x]
        main = x if main is None else main
    return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})


def _compared(meeting: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the texts that ``meeting`` (``band``, ``one``, ``two``, ``node``, ``class``) brings together."""
    return cut_lineage(meeting.select("band", "one", "two", "node", "class").join(texts.select("node", "text"), "node")
                       .groupBy("band", "one", "two").applyInArrow(_links, "left long, right long"))


def link_bands(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts of different classes that share a band.

    ``members`` has ``band``, ``node`` and ``class``; ``texts`` has ``node``, ``bytes`` and
    ``text``. The texts of a large band are cut into blocks, which are compared within
    themselves and with a few texts of the whole band. That settles most groups of copies;
    only texts outside the band's largest class then meet the other blocks.
    """
    members = members.join(texts.select("node", "bytes"), "node")
    blocks = lambda size: F.greatest(F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("int")
    place = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    bands = cut_lineage(members.groupBy("band").agg(blocks(F.sum("bytes")).alias("blocks"), F.min("class").alias("low"), F.max("class").alias("high"))
                        .where("low < high").select("band", "blocks"))
    alone = members.join(bands, "band").select("band", "node", "class", place("blocks").alias("one"))
    crowded = bands.where("blocks > 1")
    if crowded.isEmpty():
        return _compared(alone.withColumn("two", F.col("one")), texts)

    crowd = cut_lineage(members.join(crowded, "band"))
    heads = (crowd.groupBy("band", "blocks")
             .agg(F.array(*[F.min(F.struct(F.xxhash64(F.lit(k), "node").alias("order"), "node", "class")) for k in range(HEADS)]).alias("heads"))
             .select("band", "blocks", F.explode("heads").alias("head"))
             .select("band", "head.node", "head.class", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one")))
    first = _compared(alone.unionByName(heads).distinct().withColumn("two", F.col("one")), texts)

    known = crowd.where("node != class").select(F.col("node").alias("left"), F.col("class").alias("right"))
    crowd = cut_lineage(_classed(crowd.select("band", "node", "bytes"), components(first.unionByName(known))))
    sides = (crowd.groupBy("band", "class").agg(F.sum("bytes").alias("size")).groupBy("band")
             .agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("classes"))
             .where("classes > 1").select("band", F.col("main.class").alias("main"), blocks(F.col("main.size")).alias("settled"),
                                          blocks(F.col("size") - F.col("main.size")).alias("open")))
    is_open = F.col("class") != F.col("main")
    block = F.when(is_open, place("open")).otherwise(F.col("open") + place("settled"))
    last = F.when(is_open, F.col("open") + F.col("settled")).otherwise(F.col("open")) - 1
    meeting = (crowd.join(sides, "band").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
               .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))
    return first.unionByName(_compared(meeting, texts))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node it is linked to over any number of ``links``.

    Every node takes the smallest class around it, then that class's own class, until
    nothing changes; the second step halves the distances in every pass.
    """
    both = links.unionByName(links.select(F.col("right").alias("left"), F.col("left").alias("right")))
    known = both.groupBy(F.col("left").alias("node")).agg(F.min("right").alias("m")).select("node", F.least("node", "m").alias("class"))
    while True:
        near = (both.join(known.select(F.col("node").alias("right"), "class"), "right")
                .groupBy(F.col("left").alias("node")).agg(F.min("class").alias("near")))
        better = known.join(near, "node").select("node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jump = better.select(F.col("node").alias("class"), F.col("class").alias("further"))
        after = cut_lineage(better.join(jump, "class", "left").select("node", "old", F.least("class", "further").alias("class")))
        changed = after.where("class < old").limit(1).count()
        known = after.select("node", "class")
        if not changed:
            return known


def _classed(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with the class of their ``node``; a text without links is its own."""
    return rows.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text), ``class_id`` and ``kept`` for every document.

    Documents whose bags of five-word shingles have a weighted Jaccard similarity of 0.8
    or more are linked; a class holds all that are linked directly or through others. Its
    ``class_id`` is its smallest ``doc_id``, and that document is ``kept``. Null and empty
    texts are equal texts. Rows that repeat a ``doc_id`` and text get equal rows. Other
    columns are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))  # null and empty texts are equal
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(1), text).alias("mark2"), text.alias("text"))
    signed = cut_lineage(marked.mapInArrow(_sign, f"doc_id {kind}, mark long, mark2 long, signature array<int>"))
    texts = cut_lineage(signed.groupBy("mark", "mark2").agg(F.min("doc_id").alias("first"), F.max("signature").alias("signature"))
                        .withColumn("node", F.monotonically_increasing_id()))

    bands = F.array(*[F.xxhash64(F.lit(b), *[F.col("signature")[b * ROWS + r] for r in range(ROWS)]) for b in range(BANDS)])
    members = texts.select("node", F.explode(bands).alias("band"))
    shared = members.groupBy("band").count().where("count > 1")
    members = cut_lineage(members.join(shared, "band"))
    crowded = cut_lineage(members.groupBy("node").agg(F.max(F.struct("count", "band")).alias("most")))
    # The texts that meet another one, each once.
    wanted = sized(texts.join(crowded.select("node"), "node").select("node", F.col("first").alias("doc_id"), "mark"))
    candidates = stored(marked.alias("m").join(wanted.alias("w"), F.expr("m.mark = w.mark and m.doc_id <=> w.doc_id"))
                        .select("w.node", F.octet_length("m.text").alias("bytes"), "m.text").dropDuplicates(["node"]), "near")
    first = link_bands(crowded.select("most.band", "node", F.col("node").alias("class")), candidates)
    second = link_bands(_classed(members.select("band", "node"), components(first)), candidates)

    grouped = _classed(texts.select("node", "mark", "mark2", "first"), components(first.unionByName(second)))
    ids = grouped.groupBy("class").agg(F.min("first").alias("class_id"))
    grouped = grouped.join(ids, "class").select("mark", "mark2", "class_id")
    return (signed.select("doc_id", "mark", "mark2").join(grouped, ["mark", "mark2"])
            .select("doc_id", "mark", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")))
