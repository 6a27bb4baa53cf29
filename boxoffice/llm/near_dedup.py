"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Texts with the same set of shingles form one class, and one of each class goes on. In each of
several independent trees, documents branch by the smallest of their shingles under a random hash.
A node with few documents is compared exhaustively; a larger one branches again, by two further
hashes, so that similar documents keep meeting at any depth. Comparisons inside nodes use
signatures of the smallest shingles; candidate links are then confirmed on the full sets. As groups
are what counts, the likeliest links that would join a node's documents are confirmed first, and
after that every other possible link between documents that are not in one group yet.

Some nodes stay large however often they branch: copies of one text, or documents that share a long
passage. There the documents outside the node's main group are compared with all others, in tiles
of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.shingles import mix, shingle_sets
from boxoffice.operators.components import connected_components
from boxoffice.sources.sink import stage

#: A pair with similarity 0.75 meets in a tree with probability 0.67 or more, so 10 trees miss 1 in 60,000.
TREES = 10
DEPTH = 3
BRANCHES = 2
#: Nodes of up to this many documents are compared exhaustively.
SMALL_NODE = 24

#: Shingles that one side of a tile holds, about; a document counts for ROW_COST more than it has.
TILE = 1 << 18
ROW_COST = 128
#: Shingles in more documents of a tile than this are counted by a matrix product, others pair by pair.
RARE = 16

#: Hashes that documents branch by, and all that candidates are compared by.
PATH_HASHES = TREES + TREES * (DEPTH - 1) * BRANCHES
HASHES = 128
MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)

#: Size of the bitmap that picks the texts to read again (4 MB).
FILTER_BITS = 1 << 25

#: Pairs whose signatures agree in a smaller share are no candidates; at similarity 0.75 that is 1 pair in 13,000.
POSSIBLE = 0.6


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The upper 32 bits of each set's smallest value under every hash; sets must not be empty."""
    size = np.array([len(s) for s in sets])
    values, at = np.concatenate(sets), np.cumsum(size) - size
    return np.stack([np.minimum.reduceat(values * m, at) >> np.uint64(32) for m in MULTIPLIERS], axis=1).astype(np.uint32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sets = list(shingle_sets(part.column(1)))
            full = [s for s in sets if len(s)]
            signed = iter(signatures(full) if full else [])
            identity = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            rows = [next(signed) if len(s) else None for s in sets]
            signature = [None if r is None else r[:PATH_HASHES].tobytes() for r in rows]
            marks = [None if r is None else r.astype(np.uint8).tobytes() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x, pa.binary()) for x in (identity, signature, marks))],
                ["id", "n_shingles", "identity", "signature", "marks"],
            )


def _slot(tree: int, level: int, branch: int) -> int:
    return tree if level == 0 else TREES + (tree * (DEPTH - 1) + level - 1) * BRANCHES + branch


def _value(slot) -> F.Column:
    return F.substring("signature", slot * 4 + 1, F.lit(4))


def node_pairs(ids: np.ndarray, counts: np.ndarray, marks: np.ndarray, labels: np.ndarray, forest: bool) -> list[tuple[int, int]]:
    """Possible links among the documents of one node that have different labels.

    With `forest`, only the likeliest ones that together join all documents with possible links.
    """
    agree = np.stack([(marks == row).mean(axis=1) for row in marks])
    fits = 4 * np.minimum(counts[:, None], counts) >= 3 * np.maximum(counts[:, None], counts)
    left, right = np.nonzero(np.triu(fits & (agree >= POSSIBLE) & (labels[:, None] != labels), 1))
    group, pairs = np.arange(len(ids)), []
    for i in np.lexsort((ids[left] + ids[right], -agree[left, right])):
        a, b = left[i], right[i]
        if group[a] != group[b]:
            pairs.append((int(max(ids[a], ids[b])), int(min(ids[a], ids[b]))))
            if forest:
                group[group == group[b]] = group[a]
    return pairs


def _compare(forest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for node in batch.column(0):
                rows = node.values
                marks = np.frombuffer(b"".join(rows.field("marks").to_pylist()), np.uint8).reshape(len(rows), HASHES)
                ids, counts, labels = (np.asarray(rows.field(c)) for c in ("id", "n_shingles", "label"))
                found.update(node_pairs(ids, counts, marks, labels, forest))
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def path_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, id) of documents that meet in the small nodes of all trees, from `sets` (id, signature), and in the large ones left.

    Documents of the large nodes are also dealt to small blocks, which find the links of most copies.
    Rows stay narrow: signatures are only read to find the next branches of documents that share a node.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    paths = sets.select("id", "signature", tree.alias("tree")).select(
        "id", "tree", F.xxhash64("tree", _value(F.col("tree"))).alias("node")
    )
    found, signed = [], None
    for level in range(DEPTH):
        sizes = stage(paths.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("head")).where("size > 1"))
        met = stage(paths.join(sizes.hint("merge"), "node"))
        small = F.col("size") <= SMALL_NODE
        found.append(met.where(small).select("node", "id"))
        if level == DEPTH - 1:
            # Each small block of a large node also holds the node's head.
            block = F.xxhash64("node", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / (SMALL_NODE - 1)))).alias("block")
            blocks = met.where(~small).select(block, "id", "head")
            found.append(blocks.where("id != head").select("block", "id"))
            found.append(blocks.select("block", "head").distinct())
            break
        if signed is None:
            signed = stage(sets.select("id", "signature").join(met.where(~small).select("id").distinct().hint("merge"), "id"))
        slot = F.lit(TREES) + (F.col("tree") * (DEPTH - 1) + level) * BRANCHES + F.col("branch")
        branch = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch")
        paths = (
            met.where(~small)
            .join(signed.hint("merge"), "id")
            .select("id", "tree", "node", "signature", branch)
            .select("id", "tree", F.xxhash64("node", "branch", _value(slot)).alias("node"))
        )
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every, met.where(~small).select("node", "id")


def tiles(rows: DataFrame) -> DataFrame:
    """Deal large nodes, given as (node, id, n_shingles, label, ...), to tiles of bounded size.

    Every document outside its node's main group meets every other document of the node in a tile.
    `side` is 0 or 1 where a tile compares two blocks, and 2 where it compares a block with itself.
    """
    weight = F.sum(F.col("n_shingles") + ROW_COST).alias("weight")
    groups = rows.groupBy("node", "label").agg(weight).groupBy("node")
    split = groups.agg(F.max(F.struct("weight", "label")).alias("main"), F.sum("weight").alias("total")).where("main.weight < total")
    blocks = split.select(
        "node",
        F.col("main.label").alias("main"),
        F.ceil((F.col("total") - F.col("main.weight")) / TILE).alias("outer"),
        F.ceil(F.col("main.weight") / TILE).alias("inner"),
    )
    outside, place = F.col("label") != F.col("main"), F.xxhash64("id")
    block = F.when(outside, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner"))
    last = F.col("outer") - 1 + F.when(outside, F.col("inner")).otherwise(0)
    # Stored, so that the few rows are sent to the documents and no node ends in one task.
    dealt = rows.join(stage(blocks), "node").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    side = F.when(F.col("block") == F.col("other"), 2).otherwise((F.col("block") > F.col("other")).cast("int"))
    tile = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(tile.alias("tile"), side.alias("side"), *[c for c in rows.columns if c != "node"])


def _sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    side = np.asarray(tile["side"])
    return np.flatnonzero(side != 1), np.flatnonzero(side != 0)


def _with_partner(tile: pa.Table) -> pa.Table:
    """The documents of a tile that have a possible link to one with another label."""
    marks = np.frombuffer(b"".join(tile["marks"].to_pylist()), np.uint8).reshape(len(tile), HASHES)
    counts, labels = np.asarray(tile["n_shingles"]), np.asarray(tile["label"])
    left, right = _sides(tile)
    met = np.zeros(len(tile), bool)
    for i in left:
        near = right[(labels[right] != labels[i]) & (4 * np.minimum(counts[right], counts[i]) >= 3 * np.maximum(counts[right], counts[i]))]
        near = near[np.count_nonzero(marks[near] == marks[i], axis=1) >= POSSIBLE * HASHES]
        met[near] = True
        met[i] |= len(near) > 0
    return tile.select(["tile", "side", "id", "label"]).filter(pa.array(met))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common; the diagonal is not filled in."""
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    sizes = np.diff(np.r_[starts, len(values)])
    rare = np.repeat(sizes <= RARE, sizes)
    own, who = values[rare], owner[rare]
    both = np.zeros(n * n, np.float32)
    for step in range(1, RARE):
        same = own[step:] == own[:-step]
        both += np.bincount(who[:-step][same] * n + who[step:][same], minlength=n * n)
    both = both.reshape(n, n)
    both += both.T
    often = np.flatnonzero(sizes > RARE)
    for at in range(0, len(often), 1024):
        part = often[at : at + 1024]
        holds = np.zeros((n, len(part)), np.float32)
        for column, k in enumerate(part):
            holds[owner[starts[k] : starts[k] + sizes[k]], column] = 1
        both += holds @ holds.T
    return both


def _tile_links(similarity: int):
    def run(tile: pa.Table) -> pa.Table:
        """One link for each two labels of a tile that are linked."""
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
        ids, labels, counts = np.asarray(tile["id"]), np.asarray(tile["label"]), np.array([len(s) for s in sets])
        left, right = _sides(tile)
        both = common_shingles(sets)[np.ix_(left, right)]
        linked = 100 * both >= similarity * (counts[left][:, None] + counts[right] - both)
        i, j = np.nonzero(linked & (labels[left][:, None] != labels[right]))
        a, b = left[i], right[j]
        ends = np.sort(np.stack([labels[a], labels[b]], axis=1), axis=1)
        first = np.unique(ends, axis=0, return_index=True)[1]
        a, b = ids[a[first]], ids[b[first]]
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return run


def _confirm(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def shingles_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the texts whose id is in `wanted`, without moving the other texts.

    A bitmap of hashed ids, of at most FILTER_BITS bits, passes the wanted texts and few others;
    the join that follows is exact.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marked = wanted.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("block"))
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in marked.agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    sent = texts.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.asarray(batch.column(2))
            own = batch.filter(pa.array((sent.value[places >> 3] >> (places & 7) & 1).astype(bool)))
            sets = pa.array([s.tobytes() for s in shingle_sets(own.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([own.column(0), sets], ["id", "shingles"])

    found = texts.select("id", "text", place.alias("place")).mapInArrow(run, "id long, shingles binary")
    return found.join(wanted.hint("merge"), "id").dropDuplicates(["id"])


def near_duplicates(docs: DataFrame, *, similarity: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `similarity` percent or more (at least 75).

    One row comes out per input row: id, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether that is the row's own id). Texts without words are linked with nothing.
    Ids are integers; rows that repeat an id share a component if their texts do. Other columns
    are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = stage(texts.mapInArrow(_describe, "id long, n_shingles long, identity binary, signature binary, marks binary"))
    worded = described.where("n_shingles > 0")
    firsts = [F.first(c).alias(c) for c in ("n_shingles", "signature", "marks")]
    classes = stage(worded.groupBy("identity").agg(F.min("id").alias("id"), *firsts))
    small, large = path_nodes(classes)
    compared = classes.select("id", "n_shingles", "marks").hint("merge")
    members = stage(small.join(compared, "id"))

    def labelled_by(rows: DataFrame, labels: DataFrame) -> DataFrame:
        return rows.join(labels.hint("merge"), "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")

    def possible(labels: DataFrame | None) -> DataFrame:
        """Distinct pairs to confirm: without labels the likeliest, else all between different ones."""
        rows = members.withColumn("label", F.col("id")) if labels is None else labelled_by(members, labels)
        grouped = rows.groupBy("node").agg(F.collect_list(F.struct("id", "n_shingles", "marks", "label")).alias("rows"))
        return grouped.select("rows").mapInArrow(_compare(labels is None), "a long, b long").distinct()

    def sets_of(*ids: DataFrame) -> DataFrame:
        wanted = ids[0]
        for more in ids[1:]:
            wanted = wanted.union(more)
        return stage(shingles_of(texts, wanted.toDF("id").distinct()))

    def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "left").hint("merge"), "a").join(sets.toDF("b", "right").hint("merge"), "b")
        return stage(both.select("a", "b", "left", "right").mapInArrow(_confirm(similarity), "a long, b long"))

    likely = stage(possible(None))
    links = confirmed(likely, sets_of(likely.select("a"), likely.select("b")))
    labels = connected_components(links)
    others = stage(possible(labels).join(likely, ["a", "b"], "left_anti"))
    # What large nodes still hold of documents with different labels is compared in tiles.
    dealt = tiles(stage(labelled_by(large.join(compared, "id"), labels)))
    near = stage(dealt.groupBy("tile").applyInArrow(_with_partner, "tile long, side int, id long, label long"))
    sets = sets_of(others.select("a"), others.select("b"), near.select("id"))
    in_tiles = near.join(sets.hint("merge"), "id").groupBy("tile").applyInArrow(_tile_links(similarity), "a long, b long")
    links = links.union(confirmed(others, sets)).union(in_tiles)
    found = connected_components(links)
    labelled = stage(
        classes.select("identity", "id").join(found, "id", "left").select("identity", F.coalesce("component", "id").alias("component_id"))
    )
    grouped = worded.select("identity", "id", "n_shingles").join(labelled.hint("merge"), "identity").select("id", "n_shingles", "component_id")
    alone = described.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id", F.equal_null("id", "component_id").alias("kept"))
