"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets form a class, whose smallest ``doc_id``
   stands for it from then on; large groups of copies cost one row.
2. SuperMinHash signatures are cut into 32 bands of 4 slots. Two documents of
   similarity 0.8 share no band with a probability below 1e-7.
3. In each band bucket every document is held against the smallest one, on the
   full sets, and confirmed links are grouped by union-find.
4. Buckets that still hold several groups have links left to find: documents
   outside a bucket's largest group are held against all of it, in blocks of
   bounded size. No list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tachyard.llm.components import Forest, components
from tachyard.llm.shingles import mix, shingle_sets, text_slices
from tachyard.llm.superminhash import signatures
from tachyard.llm.tables import read, stored

BANDS, BAND_SLOTS = 32, 4
#: Documents of a bucket that meet in one task.
BLOCK = 1024
#: Signatures that agree this much less than the threshold rule a pair out: five standard errors.
SLACK = 0.18

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, marks binary"


def _signed(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle_words)
                slots = signatures(sets)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for k in range(BAND_SLOTS):
                    bands = mix(bands + slots[:, k:BANDS * BAND_SLOTS:BAND_SLOTS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                marks = (slots & np.uint64(255)).astype(np.uint8)
                prints = [np.array([int(f(s).sum(dtype=np.uint64)) if len(s) else 0 for s in sets], np.uint64)
                          for f in (lambda s: s, lambda s: mix(s + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                             pa.array(bands.view(np.int64).ravel())),
                    pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "marks"])
    return sign


def _linked(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    """Whether two sorted sets reach the Jaccard threshold, in whole numbers."""
    n, d = threshold.numerator, threshold.denominator
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if d * len(small) < n * len(large):
        return False
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    common = int((large[at] == small).sum())
    return d * common >= n * (len(a) + len(b) - common)


def _sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [s for _, _, data, offsets in text_slices(column) for s in shingle_sets(data, offsets, shingle_words)]


def _confirmed(shingle_words: int, threshold: Fraction):
    """Keep the pairs whose texts reach the threshold."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                pairs = zip(_sets(part.column("text"), shingle_words), _sets(part.column("near_text"), shingle_words))
                yield part.select(["node", "near"]).filter(pa.array([_linked(a, b, threshold) for a, b in pairs],
                                                                    pa.bool_()))
    return confirm


def _across(shingle_words: int, threshold: Fraction):
    """Links between the groups that meet in one block of a bucket."""
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["node"].to_numpy()
        forest, group = Forest(), table["component"].to_pylist()
        stray = table["stray"].to_numpy(zero_copy_only=False)
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = np.array(table["bands"].to_pylist(), np.int64)
        # Each pair is tested in the first band that it shares.
        band = int(np.flatnonzero(bands[0] == table["bucket"][0].as_py())[0])
        sets = [s for chunk in table["text"].chunks for s in _sets(chunk, shingle_words)]
        sizes = np.array([len(s) for s in sets])
        others, least = np.flatnonzero(~stray), float(threshold)
        found = []
        for x in np.flatnonzero(stray).tolist():
            fit = others[(np.minimum(sizes[others], sizes[x]) >= least * np.maximum(sizes[others], sizes[x]) - 1e-9)
                         & ~(bands[others, :band] == bands[x, :band]).any(axis=1)]
            alike = (marks[fit] == marks[x]).mean(axis=1)
            fit, alike = fit[alike >= least - SLACK], alike[alike >= least - SLACK]
            for y in fit[np.argsort(-alike)].tolist():
                if forest.find(group[x]) != forest.find(group[y]) and _linked(sets[x], sets[y], threshold):
                    forest.union(group[x], group[y])
                    found.append((int(ids[x]), int(ids[y])))
        return pa.table({"node": pa.array([a for a, _ in found], pa.int64()),
                         "near": pa.array([b for _, b in found], pa.int64())})
    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Group documents linked by shingle sets of at least ``threshold`` similarity.

    Returns per document ``n_shingles``, the smallest ``doc_id`` it reaches over
    links as ``component_id``, and whether it is that document as ``kept``.
    A text with fewer words than a shingle has all of them as its one shingle.
    Null texts and texts without words have no shingles and link with nothing.
    An empty table gives no rows; other columns than ``doc_id`` and ``text``
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_signed(shingle_words), SIGNED), "signatures")
    filled = signed.filter("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(filled.groupBy(same).agg(F.min("doc_id").alias("class_id")), "classes")
    heads = filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    entries = heads.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("near"), F.count("*").alias("size")).filter("size > 1")
    members = stored(entries.join(shared, "bucket"), "buckets")

    pairs = members.filter("node <> near").select("node", "near").distinct()
    near_texts = texts.select(F.col("doc_id").alias("near"), F.col("text").alias("near_text"))
    node_texts = texts.withColumnRenamed("doc_id", "node")
    links = stored(pairs.join(node_texts, "node").join(near_texts, "near")
                   .mapInArrow(_confirmed(shingle_words, threshold), "node long, near long"), "confirmed")
    groups = components(links)

    placed = (members.filter("size > 2").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = (parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                         F.max("n").alias("main_size"), F.count("*").alias("groups"))
             .filter("groups > 1"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    stray_blocks = F.ceil((F.col("size") - F.col("main_size")) / BLOCK).cast("int")
    own, every = (lambda n: F.array(F.pmod(F.xxhash64("node"), n).cast("int"))), lambda n: F.sequence(F.lit(0), n - 1)
    cells = placed.join(mixed, "bucket").select(
        "bucket", "node", "component", F.explode(F.concat(
            F.transform(every(stray_blocks), lambda s: F.struct(s.alias("s"), own(blocks)[0].alias("b"),
                                                                F.lit(False).alias("stray"))),
            F.when(F.col("component") != F.col("main"),
                   F.transform(every(blocks), lambda b: F.struct(own(stray_blocks)[0].alias("s"), b.alias("b"),
                                                                 F.lit(True).alias("stray"))))
            .otherwise(F.array()))).alias("cell")).select("bucket", "node", "component", "cell.*")
    more = (cells.join(heads.select(F.col("doc_id").alias("node"), "bands", "marks"), "node").join(node_texts, "node")
            .groupBy("bucket", "s", "b").applyInArrow(_across(shingle_words, threshold), "node long, near long"))
    groups = components(links.unionByName(more))

    found = (classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select(*same, F.coalesce("component", "class_id").alias("component_id")))
    return (signed.select("doc_id", *same).join(found, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of neighbouring words."""
    return near_duplicates(read(spark, root, "documents"), shingle_words=2)
