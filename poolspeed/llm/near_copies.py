"""Near copies among documents, found with an LSH forest over MinHash signatures.

Each document's set of word shingles gets a MinHash signature.  The forest
holds the signatures in several sorted orders, each by other hash functions
first.  Candidates are neighbours in an order that share a prefix: in crowded
regions they share a longer one than in sparse ones, so the depth adapts.
Candidates whose signatures agree enough are confirmed on their full sets.
What crowded regions still hold apart is then compared in blocks, row by row,
except for rows with too many shingles of their own to be similar to any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.components import connected
from poolspeed.llm.shared import (
    BROADCAST_IDS, chunks, mix, split_words, stored, window_hashes, word_hashes,
)
from poolspeed.session import small_side

#: Hash functions of a signature; those that lead an order; the values it sorts by.
FUNCTIONS, LEADING, DEPTH = 96, 3, 12
ORDERS = FUNCTIONS // LEADING
#: Other documents in the widest region of an order that is compared in full.
NEIGHBOURS = 7
#: Orders and reach of the passes: the first ones tie most copies together.
PASSES = [(8, 1), (ORDERS, 1), (ORDERS, NEIGHBOURS)]
#: Orders whose crowded regions are compared at a time: few at first, so that later ones hold less apart.
SHARES = [range(2), range(2, 8), range(8, ORDERS)]
#: Rows of a crowded region that a task compares with as many others at a time.
BLOCK = 256
#: Signatures that agree less than the wanted similarity by this much are no candidates.
SLACK = 0.25

_rng = np.random.default_rng(20_240_501)
_FACTORS = _rng.integers(0, 1 << 31, FUNCTIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, FUNCTIONS, np.uint32)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words, A-Z in lower case.

    A text with fewer words has one run of all of them, one without words none.
    """
    words = word_hashes([w.lower() for w in split_words(text)])
    return np.unique(window_hashes(words, min(width, len(words)) or 1))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each hash function, 16 bits of the smallest value that it gives a set."""
    least = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        values = (short[at:at + 1024] ^ _SHIFTS[:, None]) * _FACTORS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, two digests of the whole set, and its signature."""
    def sketch(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                h = shingles(text.as_py(), width)
                rows.append((len(h), int(mix(h).sum(dtype=np.uint64).astype(np.int64)),
                             int(mix(~h).sum(dtype=np.uint64).astype(np.int64)), signature(h).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                ["doc_id", "n_shingles", "digest", "digest2", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest long, digest2 long, signature binary")


def forest(nodes: DataFrame, orders: int, turn: int) -> DataFrame:
    """The first ``orders`` sorted orders of ``nodes`` (id, component, signature).

    ``turn`` varies which values come after the leading ones.
    """
    rng = np.random.default_rng(turn)
    paths = [np.concatenate([np.arange(k * LEADING, (k + 1) * LEADING),
                             rng.permutation(FUNCTIONS)[:DEPTH - LEADING]]) for k in range(orders)]

    def plant(batches):
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(n, FUNCTIONS)
            for k, path in enumerate(paths):
                keys = values[:, path].astype(">u2").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, k, np.int32)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * DEPTH), n, [None, pa.py_buffer(keys)])
                     .cast(pa.binary()), batch.column(0), batch.column(1)],
                    ["tree", "path", "id", "component"])

    return (nodes.select("id", "component", "signature")
            .mapInArrow(plant, "tree int, path binary, id long, component long")
            .repartitionByRange("tree", "path", "id").sortWithinPartitions("tree", "path", "id"))


def _shared(batches, reach: int):
    """Sorted rows with how many leading values each shares with the row before.

    Yields (tables of id and component, shared, number of rows seen before);
    the last ``reach`` rows come again at the start of the next batch.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, DEPTH)
        rows = [path, *(batch.column(k).to_numpy() for k in (0, 2, 3))]
        seen = 0 if last is None else len(last[0])
        if seen:
            rows = [np.concatenate(x) for x in zip(last, rows, strict=True)]
        equal = (rows[0][1:] == rows[0][:-1]) & (rows[1][1:] == rows[1][:-1])[:, None]
        yield rows[2], rows[3], np.append(0, np.logical_and.accumulate(equal, axis=1).sum(axis=1)), seen
        last = [x[-reach:] for x in rows]


def crowded(planted: DataFrame) -> DataFrame:
    """Ids that share a leading prefix with another in some order."""
    def find(batches):
        for ids, _, shared, _ in _shared(batches, 1):
            at = np.flatnonzero(shared >= LEADING)
            yield pa.RecordBatch.from_arrays([pa.array(np.union1d(ids[at], ids[at - 1]))], ["id"])

    return planted.mapInArrow(find, "id long").distinct()


def neighbours(planted: DataFrame, reach: int) -> DataFrame:
    """Pairs of different components that share a long enough prefix in some order.

    A region is a run of rows that share a prefix.  Each row pairs with all
    others in the widest region around it, from ``LEADING`` values on, that
    has no more than ``reach`` other rows; if none is as small, with those
    up to ``reach`` places away that share all values.
    """
    def pair(batches):
        for ids, components, shared, seen in _shared(batches, reach):
            depth = np.full(len(ids), DEPTH)
            for d in range(DEPTH - 1, LEADING - 1, -1):
                region = np.cumsum(shared < d)
                depth[np.bincount(region)[region] <= reach + 1] = d
            found, common = [], shared
            for k in range(1, min(reach, len(ids) - 1) + 1):
                # In sorted order, two rows share the least of what the steps between them do.
                common = np.minimum(common[1:], shared[1:len(ids) - k + 1])
                near = common >= np.minimum(depth[k:], depth[:-k])
                near &= components[k:] != components[:-k]
                near[:max(0, seen - k)] = False  # paired with the batch before
                at = np.flatnonzero(near)
                found.append(np.stack([ids[at], ids[at + k], components[at], components[at + k]]))
            if found and (pairs := np.concatenate(found, axis=1)).size:
                pairs = np.where(pairs[0] < pairs[1], pairs, pairs[[1, 0, 3, 2]])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(pairs, axis=1)],
                                                 ["a", "b", "ca", "cb"])

    return planted.mapInArrow(pair, "a long, b long, ca long, cb long").distinct()


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` whose signatures agree in enough places."""
    least = (percent / 100 - SLACK) * FUNCTIONS

    def agree(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16)
                        .reshape(-1, FUNCTIONS) for k in (4, 5))
                keep = pa.array((a == b).sum(axis=1) >= least)
                yield pa.RecordBatch.from_arrays(batch.columns[:4], ["a", "b", "ca", "cb"]).filter(keep)

    a, b = (nodes.select(F.col("id").alias(x), F.col("signature").alias(f"s{x}")) for x in "ab")
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "ca", "cb", "sa", "sb")
            .mapInArrow(agree, "a long, b long, ca long, cb long"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` whose full shingle sets have a Jaccard similarity of ``percent`` or more."""
    a, b = (sets.select(F.col("id").alias(x), F.col("hashes").alias(f"h{x}")) for x in "ab")
    both = F.size(F.array_intersect("ha", "hb"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("ha") + F.size("hb") - both)).select("a", "b", "ca", "cb"))


def shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """id and sorted shingle hashes of the documents in ``ids``."""
    def hashed(batches):
        for batch in chunks(batches, 256):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingles(x.as_py(), width).view(np.int64) for x in batch.column(1)],
                                           pa.list_(pa.int64()))], ["id", "hashes"])

    return (docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
            .mapInArrow(hashed, "id long, hashes array<long>"))


def leading_regions(nodes: DataFrame, orders: range) -> DataFrame:
    """``nodes`` once for each of ``orders``: ``region`` names the leading values, in place of the signature."""
    others = [c for c in nodes.columns if c != "signature"]

    def lead(batches):
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, FUNCTIONS)
            for k in orders:
                region = np.full(n, k, np.int64)
                for value in values[:, k * LEADING:(k + 1) * LEADING].T:
                    region = region << 16 | value
                yield pa.RecordBatch.from_arrays([pa.array(region), *map(batch.column, others)], ["region", *others])

    return nodes.mapInArrow(lead, ", ".join(f"{c} long" for c in ["region", *others]))


def linkable(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``nodes`` with ``able``: 1 if a row may be similar to another one of its crowded regions, else 0.

    Similar sets share a number of shingles that follows from both sizes.
    Shingles that no other row has are never shared, so a row with too many of
    them is similar to none, not even to the smallest row of its regions.
    """
    sized = nodes.join(sets.select("id", F.size("hashes").cast("long").alias("size")), "id")
    rows = leading_regions(sized, range(ORDERS))
    regions = (rows.groupBy("region", "component").agg(F.count("*").alias("n"), F.min("size").alias("least"))
               .groupBy("region").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.min("least").alias("least"))
               .filter((F.col("n") > NEIGHBOURS + 1) & (F.col("n") > F.col("most"))).select("region", "least"))
    inside = stored(rows.join(small_side(stored(regions, "regions"), BROADCAST_IDS), "region")
                    .groupBy("id").agg(F.min("size").alias("size"), F.min("least").alias("least")), "inside")
    own = (sets.join(inside, "id", "left_semi").select("id", F.explode("hashes").alias("hash"))
           .groupBy("hash").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    able = (inside.join(own, "id", "left")
            .filter((100 * shared >= percent * F.col("size"))
                    & ((100 + percent) * shared >= percent * (F.col("size") + F.col("least"))))
            .select("id", F.lit(1).cast("long").alias("able")))
    return stored(nodes.join(able, "id", "left").withColumn("able", F.coalesce("able", F.lit(0).cast("long"))), "nodes")


def divided(nodes: DataFrame, orders: range) -> DataFrame:
    """Rows of the crowded regions of ``orders`` that hold several components, dealt to blocks.

    A region is crowded when ``neighbours`` does not compare all its rows.  Of the
    rows that are ``able`` to be linked, those outside the largest component
    ask, and all answer: each asking row meets each answering one in one of the
    blocks (``region``, ``a``, ``b``).
    """
    rows = leading_regions(nodes, orders)
    regions = (rows.groupBy("region", "component").agg(F.count("*").alias("every"), F.sum("able").alias("n"))
               .groupBy("region").agg(F.sum("every").alias("every"), F.sum("n").alias("n"),
                                      F.max(F.struct("n", "component")).alias("most"))
               .filter((F.col("every") > NEIGHBOURS + 1) & (F.col("n") > F.col("most.n")))
               .select("region", F.col("most.component").alias("largest"),
                       F.ceil((F.col("n") - F.col("most.n")) / BLOCK).cast("int").alias("asking"),
                       F.ceil(F.col("n") / BLOCK).cast("int").alias("answering")))
    rows = rows.filter("able = 1").join(small_side(stored(regions, "regions"), BROADCAST_IDS), "region")

    def dealt(asks: bool, own: str, other: str, a: str, b: str) -> DataFrame:
        return (rows.filter("component != largest" if asks else "true")
                .withColumn(a, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(b, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("region", "a", "b", "id", F.lit(asks).alias("asks")))

    return dealt(True, "asking", "answering", "a", "b").unionByName(dealt(False, "answering", "asking", "b", "a"))


def crossings(nodes: DataFrame, sets: DataFrame, percent: int, orders: range) -> DataFrame:
    """Links (u, v) of components with similar documents in a crowded region of ``orders``.

    Each task compares whole blocks and returns only links between components
    that it has not yet tied together, so the result grows with the
    documents and not with their pairs.
    """
    least = (percent / 100 - SLACK) * FUNCTIONS

    def compare(rows: pa.Table) -> pa.Table:
        order = rows["region"][0].as_py() >> 16 * LEADING
        asks = rows["asks"].to_numpy()
        component = rows["component"].to_numpy()
        tied = component.copy()
        marks = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, FUNCTIONS)
        hashes = rows["hashes"].combine_chunks()
        sizes = hashes.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        names, codes = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
        answers = np.flatnonzero(~asks)
        links = []
        for k in np.flatnonzero(asks):
            others = answers[tied[answers] != tied[k]]
            same = marks[others] == marks[k]
            likely = same.sum(axis=1) >= least
            # Two rows may share several regions; the first one compares them.
            others = others[likely]
            others = others[same[likely].reshape(-1, ORDERS, LEADING).all(axis=2).argmax(axis=1) == order]
            if not len(others):
                continue
            own = np.zeros(len(names), bool)
            own[codes[ends[k] - sizes[k]:ends[k]]] = True
            both = np.array([np.count_nonzero(own[codes[ends[x] - sizes[x]:ends[x]]]) for x in others])
            for x in others[100 * both >= percent * (sizes[k] + sizes[others] - both)]:
                if tied[x] != tied[k]:
                    links.append((component[k], component[x]))
                    tied[tied == tied[x]] = tied[k]
        u, v = zip(*links, strict=True) if links else ([], [])
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return (divided(nodes, orders).join(nodes, "id").join(sets, "id")
            .select("region", "a", "b", "asks", "component", "signature", "hashes")
            .groupBy("region", "a", "b").applyInArrow(compare, "u long, v long"))


def _merged(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the components that ``links`` (u, v) tie together made one."""
    roots = connected(links)
    return stored(nodes.join(roots, nodes["component"] == roots["node"], "left")
                  .withColumn("component", F.coalesce("root", "component")).select(*nodes.columns), "nodes")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest
    doc_id that links reach, and the document with that id is kept.  Equal
    sets are joined first, by digest, and stand for one node.  Quick passes tie
    most copies together, so that the full one compares only documents not yet
    connected.  At last, all documents of a crowded region that are still in
    different components, and share enough shingles with others, are compared.  At a similarity of 0.75, a pair is missed
    with a probability of about 2e-8, however many copies there are.

    A text without words is linked with nothing.  Rows without a doc_id are
    kept and have no component.  Rows that share a doc_id count as one
    document, of which one text is compared.  Only doc_id and text are read.
    """
    sketched = stored(sketches(docs, width), "sketches")
    one = (sketched.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id")
           .agg(F.max(F.struct("digest", "digest2", "signature")).alias("s")).select("doc_id", "s.*"))
    same = one.groupBy("digest", "digest2").agg(F.min("doc_id").alias("first"))
    member = stored(one.join(same, ["digest", "digest2"]), "members")
    nodes = member.filter("doc_id = first").select(F.col("doc_id").alias("id"), "signature")
    alone = nodes.withColumn("component", F.col("id"))
    ids = stored(crowded(forest(alone, ORDERS, 0)), "crowd")
    sets = stored(shingle_sets(docs, ids, width).dropDuplicates(["id"]), "shingles")
    nodes = stored(alone.join(ids, "id", "left_semi"), "nodes")
    for turn, (orders, reach) in enumerate(PASSES):
        pairs = _likely(neighbours(forest(nodes, orders, turn), reach), nodes, percent)
        nodes = _merged(nodes, _confirmed(pairs, sets, percent).select(F.col("ca").alias("u"), F.col("cb").alias("v")))
    nodes = linkable(nodes, sets, percent)
    for orders in SHARES:
        nodes = _merged(nodes, crossings(nodes, sets, percent, orders))
    component = F.coalesce("component", "first", sketched["doc_id"])
    return (sketched.join(member.select("doc_id", "first"), "doc_id", "left")
            .join(nodes.select(F.col("id").alias("first"), "component"), "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
