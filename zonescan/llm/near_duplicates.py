"""Near-duplicate documents by word shingles, found with SetSketch registers.

Each document's set of word shingles gets a sketch: registers hold truncated logarithms of the
smallest of exponentially distributed hash values, so that two sets agree in a register about as
often as they overlap.  Sets that agree in a whole band of registers are candidates; the likelihood
of both sketches, given the set sizes, rules out pairs that can't reach the threshold, and the rest
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescan.llm.components import connected_components
from zonescan.llm.words import hash_runs, hash_words, mix, split_words
from zonescan.operators.joins import broadcast_if_small
from zonescan.session import shared_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Sketch size: 32 bands of 5 registers miss a pair that overlaps in 80 % once in 300,000 times.
BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE, TOP = 1.001, 2**16 - 2  # registers of 16 bits: logarithms to this base, up to this value
RATE = 20.0
DOUBT = 10.0  # how much likelier the best overlap may be than the threshold, as a logarithm
TILE_SETS = 512
MARGIN = 0.03  # estimated overlap beyond the threshold that all but ensures a link
_SKETCH = "struct<n_shingles:bigint,set_key:bigint,sketch:binary,bands:array<bigint>>"

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text where it has fewer."""
    found = np.sort(hash_runs(hash_words(split_words(text)), words))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def registers(values: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    short, least = (values >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        some = short[start : start + 1024, None] * _FACTORS
        some += _SHIFTS
        np.minimum(least, some.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 2**14, 0, TOP + 1).astype("<u2")


def _sketch_column(text: Column, words: int) -> Column:
    @F.arrow_udf(_SKETCH)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, keys, sketches, bands = [], [], [], []
            for one in batch:
                values = shingles(one.as_py(), words)
                sizes.append(len(values))
                keys.append(int(mix(np.bitwise_xor.reduce(mix(values)) + np.uint64(len(values))).view(np.int64)) if len(values) else 0)
                if not len(values):
                    sketches.append(b"")
                    bands.append([])
                    continue
                own = registers(values)
                sketches.append(own.tobytes())
                numbered = np.column_stack((np.arange(BANDS), own.reshape(BANDS, -1))).astype(np.uint64)
                key = numbered[:, 0]
                for i in range(1, numbered.shape[1]):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + numbered[:, i])
                bands.append(key.view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["n_shingles", "set_key", "sketch", "bands"],
            )

    return sketch(text.cast("binary"))


def likelihood(share: np.ndarray, overlap: np.ndarray | float, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Log-likelihood of an overlap (Jaccard), given in how many registers the first set is above or below.

    ``share`` is the first set's part of both sizes together.
    """
    step = (BASE - 1) / BASE

    def apart(x):
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * step) / np.log(BASE), 1e-12, 1)

    p, q = apart(share - (1 - share) * overlap), apart((1 - share) - share * overlap)
    return above * np.log(p) + below * np.log(q) + (REGISTERS - above - below) * np.log(np.clip(1 - p - q, 1e-12, 1))


def _estimate(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array, least: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(s.to_pylist()), "<u2").reshape(-1, REGISTERS) for s in (left, right))
    n_a, n_b, least = n_left.to_numpy(), n_right.to_numpy(), least.to_numpy(zero_copy_only=False)
    above, below, share = (a > b).sum(axis=1), (a < b).sum(axis=1), n_a / (n_a + n_b)
    best, overlap = np.full(len(a), -np.inf), np.zeros(len(a))
    for value in np.linspace(0, 1, 101):
        now = likelihood(share, value, above, below)
        now[value > np.minimum(n_a, n_b) / np.maximum(n_a, n_b) + 0.005] = -np.inf
        overlap[now > best], best = value, np.maximum(best, now)
    possible = (overlap >= least) | (best - likelihood(share, least, above, below) <= DOUBT)
    return pa.StructArray.from_arrays([pa.array(overlap), pa.array(possible)], ["overlap", "possible"])


def _estimated(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``a, b`` with the ``overlap`` that their sketches tell, and whether the threshold is ``possible``."""
    of = sets.select("set_key", "n_shingles", "sketch")
    both = (
        pairs.join(of.toDF("a", "n_a", "sketch_a"), "a")
        .join(of.toDF("b", "n_b", "sketch_b"), "b")
    )
    estimate = F.arrow_udf(_estimate, "struct<overlap:double,possible:boolean>")("sketch_a", "sketch_b", "n_a", "n_b", F.lit(min_percent / 100))
    fits = 100 * F.least("n_a", "n_b") >= min_percent * F.greatest("n_a", "n_b")
    return both.select("a", "b", fits.alias("fits"), estimate.alias("e")).select("a", "b", "e.overlap", (F.col("fits") & F.col("e.possible")).alias("possible"))


def _full_sets(nodes: DataFrame, documents: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """``set_key, shingles`` of the given sets, from the text of one document each."""

    @F.arrow_udf("array<bigint>")
    def full(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), words).view(np.int64) for t in texts], pa.list_(pa.int64()))

    wanted = broadcast_if_small(nodes.distinct().join(sets, "set_key").select("set_key", "row_key").checkpoint())
    found = documents.join(wanted, "row_key").select("set_key", full(F.col("text").cast("binary")).alias("shingles"))
    return found.groupBy("set_key").agg(F.first("shingles").alias("shingles")).checkpoint()


def _confirmed(pairs: DataFrame, documents: DataFrame, sets: DataFrame, words: int, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    found = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_key")), documents, sets, words)
    both = pairs.join(found.toDF("a", "left"), "a").join(found.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= min_percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def _between_components(
    near: DataFrame, shared: DataFrame, links: DataFrame, documents: DataFrame, sets: DataFrame, words: int, min_percent: int
) -> DataFrame:
    """Links that join components of ``links``, from a full comparison inside each family of similar sets.

    A family is what hangs together by pairs whose sketches allow the threshold: those of ``near``, and
    those among all members of each band bucket.
    """
    components = connected_components(links).toDF("set_key", "component")
    # In smaller buckets, the two centres meet all others.
    crowded = shared.groupBy("bucket").count().where("count > 3").select("bucket")
    members = shared.join(crowded, "bucket").select(F.col("bucket").alias("family"), "set_key")
    sketches = sets.select("set_key", "n_shingles", "sketch")
    alike = _in_tiles(members, components, lambda _: sketches, lambda a, b: tile_candidates(a, b, min_percent)).checkpoint()
    family = connected_components(near.select("a", "b").union(alike)).toDF("set_key", "family")
    full = lambda nodes: _full_sets(nodes, documents, sets, words)
    return _in_tiles(family, components, full, lambda a, b: tile_links(a, b, min_percent))


def _in_tiles(
    members: DataFrame, components: DataFrame, content: Callable[[DataFrame], DataFrame], compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """Pairs ``a, b`` that ``compare`` finds between components inside each family.

    Takes ``family, set_key``; ``content`` gives further columns for a table of ``set_key``.  Members
    outside a family's largest component meet all others in tiles of bounded size; a tile passes on
    only pairs that join components, never all of its pairs.
    """
    members = members.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")).checkpoint()
    parts = members.groupBy("family", "component").count()
    main = F.max_by("component", F.struct("count", "component")).alias("main")
    open_families = parts.groupBy("family").agg(main, F.sum("count").alias("size"), F.max("count").alias("held")).where("size > held")
    tiles = lambda n: F.ceil(n / TILE_SETS).cast("int")
    mixed = members.join(open_families.select("family", "main", tiles(F.col("size")).alias("across"), tiles(F.col("size") - F.col("held")).alias("down")), "family").checkpoint()
    found = content(mixed.select("set_key"))
    rows = mixed.join(found, "set_key")
    place = lambda n: F.pmod(F.xxhash64("set_key"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.where("component != main").withColumn("i", place("down")).withColumn("j", every("across"))
    right = rows.withColumn("j", place("across")).withColumn("i", every("down"))
    columns = ("family", "i", "j", "component", *found.columns)
    left, right = (t.select(*columns).toDF(*columns).groupBy("family", "i", "j") for t in (left, right))
    return left.cogroup(right).applyInPandas(compare, "a bigint, b bigint")


class _Joined:
    """Components that pairs found so far have joined."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, component: int) -> int:
        while component in self.parents:
            component = self.parents[component]
        return component

    def join(self, one: int, other: int) -> bool:
        """Join two components; false if they were one already."""
        one, other = self.root(one), self.root(other)
        if one != other:
            self.parents[max(one, other)] = min(one, other)
        return one != other


def tile_candidates(left: pd.DataFrame, right: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Pairs of sets in two tables (``set_key, component, n_shingles, sketch``) that may reach the threshold.

    Sets agree in a register about as often as they overlap; pairs stay unless they agree in fewer than
    six standard deviations below the threshold's mean.  Pairs between components that earlier ones
    already join are left out.
    """
    found, joined = [], _Joined()
    if len(left) and len(right):
        share = min_percent / 100
        least = REGISTERS * share - 6 * np.sqrt(REGISTERS * share * (1 - share))
        ours, theirs = (np.frombuffer(b"".join(t["sketch"]), "<u2").reshape(-1, REGISTERS) for t in (left, right))
        keys, components, sizes = (right[c].to_numpy() for c in ("set_key", "component", "n_shingles"))
        for key, component, size, own in zip(left["set_key"], left["component"], left["n_shingles"], ours, strict=True):
            fits = (components != component) & (100 * np.minimum(sizes, size) >= min_percent * np.maximum(sizes, size))
            for j in np.flatnonzero(fits & (np.count_nonzero(theirs == own, axis=1) >= least)):
                if joined.join(component, components[j]):
                    found.append((key, keys[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def tile_links(left: pd.DataFrame, right: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Links that join components of sets in two tables (``set_key, component, shingles``).

    Links between components that earlier ones already join are left out, so there are fewer links
    than components.
    """
    if not len(left) or not len(right):
        return pd.DataFrame({"a": [], "b": []})
    sizes = right["shingles"].map(len).to_numpy()
    values = np.concatenate(list(right["shingles"]))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(right)), sizes)[order]
    keys, components = right["set_key"].to_numpy(), right["component"].to_numpy()
    found, joined = [], _Joined()

    for key, component, own in zip(left["set_key"], left["component"], left["shingles"], strict=True):
        first, last = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owner[at], minlength=len(right))
        linked = (100 * common >= min_percent * (sizes + len(own) - common)) & (components != component)
        for j in np.flatnonzero(linked):
            if joined.join(component, components[j]):
                found.append((key, keys[j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose shingle sets share at least ``min_percent`` of their union.

    Takes ``doc_id, text`` and returns a row per input row: ``doc_id, n_shingles, component_id``
    (the smallest doc_id that links reach), ``kept`` (whether that is its own), ``group_key`` (one per
    group) and ``row_key`` (a hash of id and text).  Documents without words are linked with nothing.  Rows that repeat an id are
    documents of their own; null ids name a group only if it has no other.

    Equal sets are one node.  In every band bucket, members are first compared with two of them: one
    that is the same in many buckets, so that a large group gathers around it, and one that differs.
    The best links are confirmed.  Members of a bucket that are then still apart meet each other by
    their sketches, and what may reach the threshold is compared in full, both in tiles.  So most
    copies in a large group cost a few comparisons each, and no pairs are listed.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketched = rows.select("doc_id", "row_key", _sketch_column(F.col("text"), words).alias("s")).select("doc_id", "row_key", "s.*").checkpoint()
    sets = (
        sketched.where("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.min("sketch").alias("sketch"), F.min_by("bands", "row_key").alias("bands"))
        .checkpoint()
    )
    # One shuffle by bucket serves both the choice of centres and the join with them.
    members = sets.select("set_key", F.explode("bands").alias("bucket")).where("bucket is not null").repartition("bucket")
    order = F.struct(F.xxhash64("set_key", "bucket"), F.col("set_key").alias("set_key"))
    centres = (
        members.groupBy("bucket")
        .agg(F.min("set_key").alias("common"), F.max("set_key").alias("last"), F.max(order).alias("high"))
        .where("common != last")
        .select("bucket", F.array_distinct(F.array("common", F.when(F.col("high.set_key") != F.col("common"), F.col("high.set_key")).otherwise(F.col("last")))).alias("centres"))
    )
    shared = members.join(centres, "bucket").checkpoint()
    stars = shared.select("set_key", F.explode("centres").alias("centre")).where("set_key != centre").distinct()
    near = _estimated(stars.select(F.col("set_key").alias("a"), F.col("centre").alias("b")), sets, min_percent)
    near = near.where("possible").checkpoint()
    best = F.max_by("b", F.struct("overlap", "b"))
    likely = F.min(F.when(F.col("overlap") >= min_percent / 100 + MARGIN, F.col("b")))
    first = near.groupBy("a").agg(F.array(best, F.coalesce(likely, best)).alias("b"))
    links = _confirmed(_one_way(first.select("a", F.explode("b").alias("b"))).checkpoint(), rows, sets, words, min_percent).checkpoint()
    links = links.union(_between_components(near, shared, links, rows, sets, words, min_percent))

    groups = sets.join(connected_components(links), F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("set_key", "component_id", "component")
    joined = sketched.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        F.coalesce("component", "row_key").alias("group_key"), "row_key",
    )


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The documents without all but one of each group of near duplicates; that one has the smallest doc_id.

    All columns stay.  Documents without words stay, but repeated rows of id and text become one.
    """
    found = near_duplicates(documents, words, min_percent).select("row_key", "group_key", "kept").checkpoint()
    winners = found.where("kept").groupBy("group_key").agg(F.min("row_key").alias("row_key")).select("row_key")
    counts = found.groupBy("row_key").count()
    losers = broadcast_if_small(counts.join(winners, "row_key", "left_anti").select(F.col("row_key").alias("loser")).checkpoint())
    repeated = broadcast_if_small(counts.where("count > 1").select(F.col("row_key").alias("twice")).checkpoint())
    key = F.xxhash64("doc_id", "text")
    kept = documents.join(losers, key == F.col("loser"), "left_anti")
    once = kept.join(repeated, key == F.col("twice"), "left_anti")
    return once.union(kept.join(repeated, key == F.col("twice"), "left_semi").dropDuplicates(["doc_id", "text"]))


def _one_way(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
