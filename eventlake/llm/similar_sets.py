"""Documents whose word 5-grams overlap by a Jaccard similarity of at least 0.75.

An exact join in four steps. Equal sets become one. A cheap first look at the smallest
fingerprints of each set leaves only sets that can have a partner at all. The size-aware join then
treats small and large sets differently: small ones enumerate pairs of their rarest elements, large
ones scan inverted lists of single elements, and the boundary is where the estimated work is least.
Last, links are checked on the whole sets.

Only connectivity is asked for, so members of one component are never compared again. Most links are
found beforehand among sets with the same least element under a random order, and what only members
of one component share is left out of the join. Sets sharing a signature are then first compared with
one pivot, and only what stays apart is compared pair by pair. A small sketch of each set rules out
most pairs, so that few whole sets are brought together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components, discard, stored
from eventlake.llm.windows import Words, mix
from eventlake.sources.tables import read_table

SHINGLE = 5
#: Comparing with pivots goes on while it links this share of the sets that are still apart.
PIVOT_GAIN = 0.02
#: Pivots that a set is compared with in each turn.
PIVOTS = 4
#: Random orders whose least elements find the first links.
ORDERS = 4
#: 64-bit numbers in the sketch of a set.
SKETCH = 16


def shingles(text: str | None) -> np.ndarray:
    """The distinct 5-word shingles of a text, lower-cased, as sorted fingerprints."""
    words = Words(text, lower=True)
    return np.unique(words.windows(min(SHINGLE, len(words)))) if len(words) else np.zeros(0, dtype=np.uint64)


def set_key(elements: np.ndarray) -> np.uint64:
    return np.add.reduce(mix(elements + np.uint64(0x632BE59BD9B4E019)), dtype=np.uint64)


def _signed(values) -> np.ndarray:
    return np.asarray(values, dtype=np.uint64).view(np.int64)


def _describe(batches):
    """n and key of each text's set, and its smallest elements: over a quarter of it, so that similar sets share some."""
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column("text")]
        keys = _signed([set_key(s) for s in sets])
        # equal sets need be looked at once only, and sets of one or two elements are similar to equal ones only
        first = set(np.unique(keys, return_index=True)[1].tolist())
        probes = [_signed(s[: len(s) // 4 + 1 + len(s) // 16]) if i in first and len(s) > 2 else None for i, s in enumerate(sets)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array(probes, pa.list_(pa.int64()))],
            ["id", "n", "key", "probes"],
        )


def sketch(elements: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls on each bit: two sets differ by as many elements as bits at least."""
    odd = np.bincount((elements % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_elements(elements: np.ndarray) -> np.ndarray:
    """The least element under each random order; similar sets mostly have the same."""
    return _signed([mix(elements ^ mix(np.uint64([order + 1]))).min() for order in range(ORDERS)])


def _elements(batches):
    for batch in batches:
        sets = [shingles(t.as_py()) for t in batch.column("text")]
        lists = [[_signed(s) for s in sets], [sketch(s) for s in sets], [least_elements(s) for s in sets]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("n"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["key", "n", "elements", "sketch", "least"]
        )


def possible_partners(described: DataFrame) -> DataFrame:
    """Keys of the sets (n, key, probes) that share enough of their smallest elements with other sets.

    If two sets are similar, at most a quarter of each lies outside the other. Their first common
    elements then stand among the first ``n // 4 + 1 + n // 16`` of both, at least ``m // 16 + 1`` of
    them, where ``m`` is the smallest size a partner can have.
    """
    probes = described.select("key", "n", F.explode("probes").alias("element"))
    shared = stored(probes.groupBy("element").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low <> high").select("element"), "shared")
    enough = probes.join(shared, "element").groupBy("key", "n").agg(F.count("*").alias("shared")).filter("shared >= (3 * n div 4) div 16 + 1")
    found = stored(enough.select("key").distinct(), "likely")
    discard(shared)
    return found


def signatures(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Signatures (sig, key, n, rest, usual) such that any two similar sets of different components meet in one (``can_match``).

    Elements are ordered from rare to frequent. Similar sets share an element within their first
    ``n // 4 + 1``, and two within one more. Small sets enumerate these pairs, large sets their single
    elements; sets that can have partners on both sides of the boundary do both. ``rest`` is the
    most that two sets can have in common if the signature holds their first common elements.
    ``usual`` tells how many sets an element of this one is in on average: of many altered copies of
    one text, the least altered is the most usual.
    """
    placed = sets.join(labels.withColumnRenamed("node", "key"), "key")
    each = placed.select("key", "n", "component", F.explode("elements").alias("element"))
    ends = F.min("component").alias("low"), F.max("component").alias("high")
    counts = stored(each.groupBy("element").agg(F.count("*").alias("sets"), *ends).filter("low <> high").select("element", "sets"), "counts")
    ordered = stored(
        each.join(counts, "element")
        .groupBy("key", "n", "component").agg(F.sort_array(F.collect_list(F.struct("sets", "element"))).alias("common"))
        # elements of no other component come first in the order and cannot match
        .selectExpr("key", "n", "component", "common", "size(common) AS c", "int(n div 4 + 1 - (n - size(common))) AS room",
                    "float(aggregate(common, 0D, (a, x) -> a + x.sets) / n) AS usual")
        .filter("room > 0")
        .selectExpr("key", "n", "component", "c", "room", "usual", "slice(common, 1, room + 1) AS common"),
        "ordered",
    )
    discard(counts)
    work = (
        ordered.selectExpr(
            "n", "size(common) * (size(common) - 1) / 2 AS pairs", "aggregate(slice(common, 1, room), 0D, (a, x) -> a + x.sets) AS scans"
        )
        .groupBy(F.floor(4 * F.log2("n")).alias("size_class")).agg(F.max("n").alias("n"), F.sum("pairs").alias("pairs"), F.sum("scans").alias("scans"))
        .orderBy("n").collect()
    )
    bounds = [0, *(w.n for w in work)]
    boundary = min(bounds, key=lambda b: sum(w.pairs if w.n <= b else w.scans for w in work))
    pairs = f"""CASE WHEN n <= {boundary} THEN flatten(transform(common, (x, i) -> transform(slice(common, i + 2, size(common)),
        (y, j) -> struct(xxhash64(x.element, y.element) AS sig, c - i - j AS rest)))) ELSE array() END"""
    single = f"""CASE WHEN 4 * n > 3 * {boundary} THEN transform(slice(common, 1, room),
        (x, i) -> struct(x.element AS sig, c - i AS rest)) ELSE array() END"""
    listed = ordered.selectExpr("key", "n", "component", "usual", f"inline(concat({pairs}, {single}))")
    # a signature of one component only leads nowhere
    met = listed.groupBy("sig").agg(*ends).filter("low <> high").select("sig")
    found = stored(listed.select("sig", "key", "n", "rest", "usual").join(met, "sig"), "signatures")
    discard(ordered)
    return found


def can_match(n: str, rest: str, m: str, other_rest: str) -> str:
    """Whether the most that two sets of ``n`` and ``m`` elements can share makes them similar."""
    return f"7 * least({rest}, {other_rest}) >= 3 * ({n} + {m})"


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets have a similarity of at least 0.75."""
    a, b = (sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    differing = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH))
    # similar sets differ by a seventh of their sizes' sum at most
    close = pairs.join(a, "a").join(b, "b").filter(f"7 * ({differing}) <= n_a + n_b").select("a", "b")
    a, b = (sets.select(F.col("key").alias(x), F.col("elements").alias(f"of_{x}")) for x in "ab")
    return (
        close.join(a, "a").join(b, "b")
        .withColumn("both", F.size(F.array_intersect("of_a", "of_b")))
        .filter("100 * both >= 75 * (size(of_a) + size(of_b) - both)")
        .select("a", "b")
    )


def replaced(table: DataFrame, successor: DataFrame) -> DataFrame:
    """``successor`` stored in place of the ``table`` it was derived from."""
    after = stored(successor, "labels")
    discard(table)
    return after


def merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, component) after joining the components that ``links`` (a, b) connect."""
    ends = links.join(labels.selectExpr("node AS a", "component AS of_a"), "a").join(labels.selectExpr("node AS b", "component AS of_b"), "b")
    apart = stored(ends.filter("of_a <> of_b").selectExpr("of_a AS a", "of_b AS b").distinct(), "open-links")
    if not apart.isEmpty():
        joined = connected_components(apart).selectExpr("node AS component", "component AS least")
        labels = replaced(labels, labels.join(joined, "component", "left").selectExpr("node", "coalesce(least, component) AS component"))
    discard(apart)
    return labels


def first_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) of sets with one other set that has the same least element, for each random order."""
    least = sets.select("key", F.posexplode("least").alias("order", "element"))
    firsts = least.groupBy("order", "element").agg(F.min("key").alias("a"))
    return similar(least.join(firsts, ["order", "element"]).filter("a <> key").select("a", F.col("key").alias("b")).distinct(), sets)


def link_sets(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets (key, n, elements, sketch, least).

    In each turn a component joins the one with the least random rank that it is similar to. Ranks
    fall along such steps, so they never form a circle, and two jumps settle nearly all of them. Sets
    under one label are always connected; links that the turns left open are merged at the end.
    """
    links, turn = [stored(first_links(sets), "links")], 0
    # keys fall from b to a, so these steps form no circle either
    steps = links[0].groupBy(F.col("b").alias("key")).agg(F.min("a").alias("next"))
    jumps = steps.join(steps.selectExpr("key AS next", "next AS after"), "next", "left").selectExpr("key", "coalesce(after, next) AS next")
    labels = stored(sets.select("key").join(jumps, "key", "left").selectExpr("key AS node", "coalesce(next, key) AS component"), "labels")
    listed = signatures(sets, labels)
    while True:
        placed = listed.join(labels.withColumnRenamed("node", "key"), "key")
        ends = placed.groupBy("sig").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
        apart = stored(placed.join(ends.select("sig"), "sig"), "apart")
        # every set meets a few pivots of other components at a time; the first are the most usual sets
        order = "-double(usual)" if turn == 0 else f"double(xxhash64(component, {turn}))"
        rank = F.struct(
            F.expr(order).alias("o"), F.col("component").alias("other"), F.xxhash64("key", F.lit(turn)).alias("t"),
            F.col("key").alias("pivot"), F.col("n").alias("m"), F.col("rest").alias("pivot_rest"),
        )
        pivots = apart.groupBy("sig").agg(F.min(rank).alias("p")).select("sig", "p.*")
        star = (
            apart.join(pivots, "sig").filter("component <> other").filter(can_match("n", "rest", "m", "pivot_rest"))
            .groupBy(F.col("key").alias("b")).agg(F.sort_array(F.collect_set(F.struct("o", "other", "t", "pivot"))).alias("p"))
            .select(F.explode(F.slice("p.pivot", 1, PIVOTS)).alias("a"), "b")
        )
        new = stored(similar(star, sets), "links")
        found = new.count()
        links.append(new)
        if found:
            of_a, of_b = (labels.selectExpr(f"node AS {x}", f"component AS of_{x}") for x in "ab")
            steps = new.join(of_a, "a").join(of_b, "b").groupBy("of_b").agg(F.min(F.struct(F.xxhash64("of_a", F.lit(turn)).alias("o"), "of_a")).alias("p"))
            steps = stored(steps.selectExpr("of_b AS component", "p.of_a AS next"), "steps")
            further = steps.selectExpr("component AS next", "next AS after")
            jumps = steps.join(further, "next", "left").selectExpr("component", "coalesce(after, next) AS next")
            labels = replaced(labels, labels.join(jumps, "component", "left").selectExpr("node", "coalesce(next, component) AS component"))
            discard(steps)
            turn += 1
        if new.select("b").distinct().count() < PIVOT_GAIN * apart.select("key").distinct().count() or not found:
            break
        discard(apart)
    labels = merge_labels(labels, reduce(DataFrame.union, links))
    discard(listed, *links)
    open_sets = apart.drop("component").join(labels.withColumnRenamed("node", "key"), "key")
    left, right = (open_sets.select("sig", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "rest", "component"))) for side in "ab")
    rest = left.join(right, "sig").filter("component_a < component_b").filter(can_match("n_a", "rest_a", "n_b", "rest_b"))
    last = stored(similar(rest.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct(), sets), "links")
    labels = merge_labels(labels, last)
    discard(apart, last)
    return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable through similar documents. Texts without words
    (NULL, empty, blank) are similar to nothing. Rows without an id are never a component's
    smallest; other columns are ignored. Ids are expected to be unique: rows that share one are
    compared by one of their texts each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    probed = stored(texts.mapInArrow(_describe, f"id {id_type}, n long, key long, probes array<long>"), "probes")
    partners = possible_partners(probed)
    described = stored(probed.select("id", "n", "key"), "sets")
    discard(probed)
    classes = stored(described.filter("n > 0").groupBy("key", "n").agg(F.min("id").alias("first")), "classes")
    likely = classes.join(partners, "key").select(F.col("first").alias("id"), "key", "n")
    found = texts.join(likely, "id").select("key", "n", "text")
    sets = stored(found.mapInArrow(_elements, "key long, n long, elements array<long>, sketch array<long>, least array<long>").dropDuplicates(["key"]), "elements")
    linked = link_sets(sets)
    discard(sets, partners)
    placed = classes.join(linked.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(firsts, "component").select("key", "component_id"), "components")
    discard(classes, linked)
    return described.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest document it is linked with."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
