"""Exact Jaccard similarity join of documents as a metric-space join.

The Jaccard distance of two shingle sets is a metric, so pivots and the triangle inequality can
divide the join. Between unrelated texts every distance is close to 1, which no pivot separates.
The first division therefore goes by *signatures*: two linked sets differ in few shingles, so if
the range of hashes is cut into more parts than that, one part is the same in both. Documents
that share a part fall into one region; all links lie within regions.

Inside a region distances are small and pivots work. The pivot is the region's consensus, the
shingles that most of its documents hold. Each document is then its distance to the pivot and a
short list of differences:

* documents so near the pivot that the triangle inequality links them form a ball and need no
  comparison;
* the documents outside, with those of the ball that a triangle-inequality window can't rule out,
  form a smaller region, which is joined the same way;
* when a region stops shrinking, shared differences decide the remaining pairs exactly.

A region too large for one task is divided again by signatures of its own. One that they don't
divide loses its ball in a distributed pass, and what stays is joined in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasoncast.llm.arrays import PLACES, mix, shingle_sets, slices, text_bytes, word_hashes
from seasoncast.llm.components import components
from seasoncast.llm.tables import small_or_shuffled
from seasoncast.session import cut_lineage

REGION_SHINGLES = 2_000_000
FLUSH = 1_000_000
USUAL_SHARE = 0.001
PIVOT_DOCUMENTS = 64


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80,
                       region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Component of every document under links of Jaccard similarity >= ``percent`` / 100.

    ``docs`` has ``doc_id`` (long) and ``text``. A document's set holds its distinct shingles of
    ``words`` words; a shorter text is one shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links. Empty and null
    texts have no shingles and link with nothing. Rows without a doc_id link with nothing and
    have no component. Rows that share a doc_id count as one document with the links of each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = cut_lineage(docs.mapInArrow(lambda b: _prints(b, words), "doc_id long, n_shingles long, k1 long, k2 long"))
    present = prints.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = present.groupBy("k1", "k2", "n_shingles").agg(F.min("doc_id").alias("id"))

    members, before = _regions(docs.where("doc_id IS NOT NULL"), sets, words, percent), None
    edges = _join_regions(_with_sets(docs, members.where(F.col("shingles") <= region_shingles).select("region", "id"), words), percent)
    while not (large := members.where(F.col("shingles") > region_shingles)).isEmpty():
        size = large.agg(F.sum("n_shingles")).first()[0]
        if before is not None and size > 0.8 * before:
            edges = edges.union(_join_large(_with_sets(docs, large.select("region", "id"), words), percent, region_shingles))
            break
        # What is usual within these regions differs from what is usual in the corpus, and divides them.
        before = size
        ids = small_or_shuffled(large.select(F.col("id").alias("doc_id")))
        members = _regions(docs.join(ids, "doc_id", "left_semi"), sets.join(large.select("id"), "id", "left_semi"), words, percent)
        small = members.where(F.col("shingles") <= region_shingles).select("region", "id")
        edges = edges.union(_join_regions(_with_sets(docs, small, words), percent))
    # A doc_id that came with several texts ties their sets together.
    several = present.groupBy("doc_id").agg(F.countDistinct("k1", "k2").alias("n")).where("n > 1").select("doc_id")
    ties = present.join(several, "doc_id").join(sets, ["k1", "k2", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("id").alias("b"))
    linked = components(edges.union(ties))
    by_set = sets.join(linked, "id", "left").select(
        "k1", "k2", F.coalesce("component", "id").alias("component_id"))
    return prints.join(by_set, ["k1", "k2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _regions(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The sets that share a signature with others: ``id``, ``n_shingles``, ``region`` and the region's ``shingles``."""
    usual = docs.sparkSession.sparkContext.broadcast(_usual_shingles(docs, words))
    signatures = docs.mapInArrow(lambda b: _signatures(b, words, percent, usual.value), "sig long, id long, peer long")
    loose = components(signatures.repartition("sig").sortWithinPartitions("sig", "id")
                       .mapInArrow(_meetings, "a long, b long").distinct())
    members = cut_lineage(sets.join(loose, "id").select("id", "n_shingles", F.col("component").alias("region")))
    regions = members.groupBy("region").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles"))
    return cut_lineage(members.join(regions.where("documents > 1").drop("documents"), "region"))


def keep_one_per_component(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest doc_id.

    Rows without a doc_id stay. All columns are kept.
    """
    groups = jaccard_components(docs, words, percent)
    dropped = cut_lineage(groups.where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(small_or_shuffled(dropped), "doc_id", "left_anti").select(docs.columns)


def _sets_of(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(*word_hashes(*text_bytes(batch.column("text"))), words)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each non-empty run, modulo 2^64; 0 for an empty run."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full])
    return out


def _prints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit fingerprint of each document's set; doc_id passes through."""
    for batch in slices(batches):
        values, bounds = _sets_of(batch, words)
        first, second = _sums(mix(values * PLACES[2]), bounds), _sums(mix(values * PLACES[3]), bounds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(first.view(np.int64)), pa.array(second.view(np.int64))],
            ["doc_id", "n_shingles", "k1", "k2"])


def _class_edges(percent: int) -> np.ndarray:
    """Smallest set size of each size class. Linked sets lie in the same or in adjacent classes."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100**2 // percent**2)))
    return np.array(edges)


def _usual_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted shingles that about one document in ``1 / USUAL_SHARE`` holds, such as shared passages.

    Signatures leave them out, so that a passage alone brings no documents together. Two sets
    differ no more without them than with them, so no link is lost, whichever shingles these
    are. They number at most a document's mean shingles / ``USUAL_SHARE`` * 2.
    """
    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts, fresh, held, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, code = np.unique(np.concatenate([values, *fresh]), return_inverse=True)
            sums = np.bincount(code, weights=np.concatenate([counts, np.ones(held, np.int64)]), minlength=len(found)).astype(np.int64)
            kept = sums > max(1, seen * USUAL_SHARE / 4)
            return found[kept], sums[kept]

        for batch in slices(batches):
            fresh.append(_sets_of(batch, words)[0])
            held += len(fresh[-1])
            seen += batch.num_rows
            if held > FLUSH:
                values, counts = merged()
                fresh, held = [], 0
        values, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "documents"])

    found = docs.mapInArrow(often, "shingle long, documents long").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    return np.sort(found.where(F.col("documents") >= max(4, docs.count() * USUAL_SHARE / 2)).select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch], words: int, percent: int, usual: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (sig, id): hashes of parts of each document's set, at least one shared by linked sets.

    A pair meets in the class of its larger set, so a document signs for its own class and, if a
    linked set can be that large, for the next. Each class cuts the range of hashes into more
    parts than two linked sets there have differences. Every filled part before the first one
    that agrees holds a difference; so the first ``differences + 1`` filled parts are enough.
    The ``usual`` shingles are left out at first. A set that then fills too few parts also signs
    for the parts of its whole set, and if those are too few, for every part as an empty one:
    two such sets meet there.

    Of the documents that a task sees, one sends each signature; ``peer`` ties the others to it.
    """
    edges = _class_edges(percent)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in slices(batches):
        values, bounds = _sets_of(batch, words)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        sizes = np.diff(bounds)
        rare = np.ones(len(values), bool)
        if len(usual):
            rare = usual[np.minimum(np.searchsorted(usual, values), len(usual) - 1)] != values
        rare_values, rare_bounds = values[rare], np.append(0, np.cumsum(rare))[bounds]
        own = np.searchsorted(edges, sizes, "right") - 1
        partner = sizes * 100 // percent
        for step in (0, 1):
            rows = np.flatnonzero((sizes > 0) & (partner >= edges[own + step]))
            level = own[rows] + step
            largest = edges[level + 1] - 1
            needed = (sizes[rows] + np.minimum(largest, partner[rows])) * (100 - percent) // (100 + percent) + 1
            parts = 2 * largest * (100 - percent) // (100 + percent) + 1
            parts += np.where(parts > 1, 1 + parts // 6, 0)
            tag = level.astype(np.uint64) * PLACES[6]
            sigs, owner, few = _part_hashes(rare_values, rare_bounds, rows, parts, needed, tag)
            found.append((sigs, ids[rows[owner]]))
            sigs, owner, fewer = _part_hashes(values, bounds, rows[few], parts[few], needed[few], tag[few] + PLACES[7])
            found.append((sigs, ids[rows[few][owner]]))
            for i in np.flatnonzero(few)[fewer]:
                empty = mix(np.arange(parts[i], dtype=np.uint64) * PLACES[8] + tag[i])
                found.append((empty, np.full(len(empty), ids[rows[i]])))
        if sum(len(x) for x, _ in found) > FLUSH:
            yield _first_of_each(found)
            found = []
    if found:
        yield _first_of_each(found)


def _part_hashes(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray, parts: np.ndarray, needed: np.ndarray,
                 tag: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the first ``needed`` filled of each row's ``parts``, the index of each one's row, and which rows fill fewer."""
    counts = np.diff(bounds)[rows]
    if not counts.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.ones(len(rows), bool)
    index = np.repeat(bounds[:-1][rows] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    owner = np.repeat(np.arange(len(rows)), counts)
    # Sets are sorted, so equal parts of the range of hashes are runs.
    part = (values[index] >> np.uint64(32)) * parts.astype(np.uint64)[owner] >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
    sums = np.add.reduceat(mix(values[index] * PLACES[4]), starts)
    part, owner = part[starts], owner[starts]
    filled = np.bincount(owner, minlength=len(rows))
    rank = np.arange(len(owner)) - np.repeat(np.append(0, np.cumsum(filled)[:-1]), filled)
    kept = rank < needed[owner]
    return mix(sums + part * PLACES[5] + tag[owner])[kept], owner[kept], filled < needed


def _first_of_each(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Each signature once, with its smallest id; each other id once more for every such id it met."""
    sigs = np.concatenate([x for x, _ in found]).view(np.int64)
    ids = np.concatenate([x for _, x in found]).astype(np.int64)
    order = np.lexsort((ids, sigs))
    sigs, ids = sigs[order], ids[order]
    first = np.ones(len(sigs), bool)
    first[1:] = sigs[1:] != sigs[:-1]
    leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(sigs)), 0))]
    other = ids != leader
    pairs = np.unique(np.stack([ids[other], leader[other]]), axis=1) if other.any() else np.zeros((2, 0), np.int64)
    leaders = int(first.sum())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([sigs[first], mix(pairs[0].view(np.uint64)).view(np.int64)])),
         pa.array(np.concatenate([ids[first], pairs[0]])),
         pa.array(np.concatenate([ids[first], pairs[1]]), mask=np.arange(leaders + pairs.shape[1]) < leaders)],
        ["sig", "id", "peer"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from each id to the first id with its signature; rows come sorted by signature."""
    last_sig = last_id = None
    for batch in batches:
        sigs, ids, peers = (batch.column(c) for c in ("sig", "id", "peer"))
        tied = peers.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.to_numpy(zero_copy_only=False)
        a, b = [ids[tied]], [peers.filter(peers.is_valid()).to_numpy(zero_copy_only=False)]
        sigs, ids = sigs.to_numpy(zero_copy_only=False)[~tied], ids[~tied]
        if len(sigs):
            first = np.ones(len(sigs), bool)
            first[1:] = sigs[1:] != sigs[:-1]
            leader = ids[np.maximum.accumulate(np.where(first, np.arange(len(sigs)), 0))]
            if sigs[0] == last_sig:
                leader[sigs == last_sig] = last_id
            last_sig, last_id = sigs[-1], leader[-1]
            met = ids != leader
            a.append(ids[met])
            b.append(leader[met])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()), pa.array(np.concatenate(b), pa.int64())], ["a", "b"])


def _with_sets(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The members' shingle sets, as sorted 64-bit hashes; ``members`` has region, id and more."""
    columns = [c for c in members.columns if c != "id"]
    fields = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in columns)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = _sets_of(batch, words)
            rows = pa.array([values[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), batch.column("id"), rows], [*columns, "id", "items"])

    texts = docs.withColumnRenamed("doc_id", "id").join(small_or_shuffled(members), "id")
    return texts.select(*columns, "id", "text").mapInArrow(sets, f"{fields}, id long, items binary")


def _join_regions(members: DataFrame, percent: int) -> DataFrame:
    """Edges that connect the linked documents of each region; ``members``: region, id, items."""
    return (members.repartition("region").sortWithinPartitions("region")
            .mapInArrow(lambda batches: _link_runs(batches, percent), "a long, b long"))


def _link_runs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    def linked(ids: list, items: list) -> pa.RecordBatch:
        sets = [np.frombuffer(x, np.uint64) for x in items]
        labels = link_sets(sets, percent)
        ids = np.array(ids, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[labels])], ["a", "b"])

    region, ids, items = None, [], []
    for batch in batches:
        for at, key, value in zip(*(batch.column(c).to_pylist() for c in ("region", "id", "items")), strict=True):
            if at != region and ids:
                yield linked(ids, items)
                ids, items = [], []
            region = at
            ids.append(key)
            items.append(value)
    if ids:
        yield linked(ids, items)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index of a representative of each set's component, links being Jaccard >= percent / 100.

    ``sets`` are arrays of distinct values. With N the sum of two sizes and s the number of
    differences, sets link when (100 + percent) * s <= (100 - percent) * N.
    """
    parent = np.arange(len(sets))
    region = np.flatnonzero([len(x) > 0 for x in sets])
    near, far = 100 - percent, 100 + percent
    while len(region) > 1:
        sizes = np.array([len(sets[i]) for i in region])
        doc, item, radius = _differences([sets[i] for i in region], sizes)
        # By the triangle inequality through the pivot, two sets link if their slacks sum to <= 0.
        slack = far * radius - near * sizes
        centre = int(np.argmin(slack))
        ball = slack + slack[centre] <= 0
        ball[centre] = True
        _unite(parent, region[ball], region[centre])
        outside = ~ball
        if not outside.any():
            break
        # A set of the ball can link outside only if the radii are as close as a link allows.
        window = far * (radius[outside].min() - radius) <= near * (sizes + sizes[outside].max())
        rest = outside | window
        if rest.sum() > 0.7 * len(region):
            _link_by_differences(parent, region, doc, item, slack, far)
            break
        region = region[rest]
    return _roots(parent)


def _differences(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each set's differences from the consensus, as (set, item) sorted by item, and their number."""
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.bincount(code, minlength=len(values)) * 2 > len(sets)
    usual = common[code]
    place = np.cumsum(common) - 1
    absent = np.ones((len(sets), int(common.sum())), bool)
    absent[owner[usual], place[code[usual]]] = False
    lacking, what = np.nonzero(absent)
    doc = np.concatenate([owner[~usual], lacking])
    item = np.concatenate([code[~usual], len(values) + what])
    order = np.argsort(item, kind="stable")
    return doc[order], item[order], np.bincount(doc, minlength=len(sets))


def _link_by_differences(parent: np.ndarray, region: np.ndarray, doc: np.ndarray, item: np.ndarray,
                         slack: np.ndarray, far: int) -> None:
    """Unite the pairs that the pivot left open.

    With o shared differences a pair links when 2 * far * o >= the sum of its slacks, so a pair
    that the ball didn't unite shares at least one.
    """
    starts = np.flatnonzero(np.append(True, item[1:] != item[:-1]))
    lengths = np.diff(np.append(starts, len(item)))
    run = np.repeat(np.arange(len(starts)), lengths)
    shared = np.flatnonzero(lengths[run] > 1)
    by_doc = shared[np.argsort(doc[shared], kind="stable")]
    cuts = np.searchsorted(doc[by_doc], np.arange(len(region) + 1))
    runs_of = run[by_doc]
    for x in range(len(region)):
        runs = runs_of[cuts[x]:cuts[x + 1]]
        if not len(runs):
            continue
        size = lengths[runs]
        flat = np.repeat(starts[runs] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
        overlap = np.bincount(doc[flat], minlength=len(region))
        hits = np.flatnonzero((overlap > 0) & (2 * far * overlap >= slack + slack[x]))
        _unite(parent, region[hits], region[x])


def _unite(parent: np.ndarray, members: np.ndarray, other: int) -> None:
    roots = {_find(parent, i) for i in members} | {_find(parent, other)}
    low = min(roots)
    for i in roots:
        parent[i] = low


def _find(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return int(i)


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if (above == parent).all():
            return parent
        parent = above


def _join_large(members: DataFrame, percent: int, region_shingles: int) -> DataFrame:
    """Edges that connect the linked documents of regions too large for one task.

    Each region's pivot is the consensus of a few of its documents. The ball around it is united
    with one aggregate. Documents outside, and those of the ball that a window can't rule out, go
    on in blocks that meet in pairs; two blocks of the ball need not meet.
    """
    near, far = 100 - percent, 100 + percent
    members = cut_lineage(members)
    order = Window.partitionBy("region").orderBy(F.xxhash64("id"), "id")
    picked = members.withColumn("at", F.row_number().over(order)).where(F.col("at") <= PIVOT_DOCUMENTS)
    pivots = picked.groupBy("region").applyInPandas(_consensus, "region long, pivot binary")
    spread = cut_lineage(members.join(pivots, "region").mapInArrow(
        _radii, "region long, id long, items binary, size long, radius long")
        .withColumn("slack", far * F.col("radius") - near * F.col("size")))

    centre = spread.groupBy("region").agg(F.min(F.struct("slack", "id")).alias("c"))
    placed = spread.join(centre, "region").withColumn(
        "inside", (F.col("slack") + F.col("c.slack") <= 0) | (F.col("id") == F.col("c.id")))
    ball = placed.where("inside").select(F.col("id").alias("a"), F.col("c.id").alias("b"))
    outer = placed.where("NOT inside").groupBy("region").agg(
        F.min("radius").alias("from_radius"), F.max("size").alias("to_size"))
    rest = placed.join(outer, "region").where(
        f"NOT inside OR {far} * (from_radius - radius) <= {near} * (size + to_size)")
    blocks = rest.groupBy("region").agg(
        *(F.ceil(F.sum(F.when(F.col("inside") == flag, F.col("size")).otherwise(0)) * 2 / region_shingles).cast("int").alias(name)
          for flag, name in ((False, "outer_blocks"), (True, "inner_blocks"))))
    rest = rest.join(blocks, "region").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.when(F.col("inside"), F.col("inner_blocks")).otherwise(F.col("outer_blocks"))).cast("int"))
    meets = F.expr("""CASE WHEN inside THEN transform(sequence(0, outer_blocks - 1), i -> struct(i AS i, own AS j, true AS mixed))
        ELSE concat(transform(sequence(0, outer_blocks - 1), i -> struct(least(i, own) AS i, greatest(i, own) AS j, false AS mixed)),
                    transform(slice(sequence(0, inner_blocks), 1, inner_blocks), j -> struct(own AS i, j AS j, true AS mixed))) END""")
    pairs = rest.select("region", "id", "items", F.explode(meets).alias("m")).select(
        F.xxhash64("region", "m.i", "m.j", "m.mixed").alias("region"), "id", "items")
    return ball.union(_join_regions(pairs, percent))


def _consensus(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles that more than half of a region's picked documents hold."""
    values, counts = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in rows["items"]]), return_counts=True)
    return pd.DataFrame({"region": rows["region"].iloc[:1], "pivot": [values[counts * 2 > len(rows)].tobytes()]})


def _radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each set and number of its differences from the region's pivot."""
    for batch in batches:
        sizes, radii = [], []
        for items, pivot in zip(batch.column("items").to_pylist(), batch.column("pivot").to_pylist(), strict=True):
            items, pivot = np.frombuffer(items, np.uint64), np.frombuffer(pivot, np.uint64)
            both = len(np.intersect1d(items, pivot, assume_unique=True))
            sizes.append(len(items))
            radii.append(len(items) + len(pivot) - 2 * both)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("region", "id", "items")), pa.array(sizes, pa.int64()), pa.array(radii, pa.int64())],
            ["region", "id", "items", "size", "radius"])
