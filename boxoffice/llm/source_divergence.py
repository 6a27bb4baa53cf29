"""How far the sources of a language differ in their wording, and by which terms.

Every source gets a smoothed share of each term its language uses; two sources differ in a term by
(p - q)^2 / (p + q), in whole numbers, and in all by the sum over the terms.

Sources are dealt to blocks, and so are terms. A task owns one cell of the cube (source block,
source block, term block): it gets the slices of both source blocks for its terms and adds up the
partial difference of every two sources. The partial sums are then reduced along the term axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.sources.sink import stage

#: Shares are whole numbers of this size.
ONE = 1_000_000_000
#: Text that a task counts at a time.
TEXT_BYTES = 16 << 20
BLOCK_SOURCES = 128
BLOCK_TERMS = 16_384

#: Keeps letters and everything outside ASCII, lowers A-Z, and turns the rest into spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(group, term, occurrences, texts) of every term of every group of texts."""
    spaced = pa.array([t.as_buffer().to_pybytes().translate(_LETTERS) for t in texts.cast(pa.binary())], pa.binary())
    words = pc.ascii_split_whitespace(spaced.cast(pa.string()))
    coded = words.values.dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(words.offsets)))
    # In one sorted number: the group, the term and the text.
    key = (groups[text] * len(coded.dictionary) + np.asarray(coded.indices)) * len(texts) + text
    key.sort()
    pair = key // len(texts)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    new_text = np.diff(key, prepend=-1) != 0
    docs = np.add.reduceat(new_text, first, dtype=np.int64) if len(first) else first
    group, term = np.divmod(pair[first], max(1, len(coded.dictionary)))
    return group, coded.dictionary.take(pa.array(term)), np.diff(first, append=len(key)), docs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for some texts at a time."""

    def counted(rows: pa.Table) -> pa.RecordBatch:
        names = rows.group_by(["lang", "source"]).aggregate([])
        place = {pair: n for n, pair in enumerate(zip(names["lang"].to_pylist(), names["source"].to_pylist(), strict=True))}
        pairs = zip(rows["lang"].to_pylist(), rows["source"].to_pylist(), strict=True)
        group, term, n, docs = count_terms(rows["text"].combine_chunks(), np.array([place[p] for p in pairs], np.int64))
        some = np.asarray(pc.not_equal(term, ""))
        # A row without term stands for the source itself, which may have no terms at all.
        owner = pa.array(np.append(group[some], np.arange(len(place))))
        none = np.zeros(len(place), np.int64)
        columns = [names[c].combine_chunks().take(owner) for c in ("lang", "source")]
        columns += [pa.concat_arrays([term.filter(pa.array(some)), pa.nulls(len(place), pa.string())])]
        columns += [pa.array(np.append(c[some], none)) for c in (n, docs)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    held, size = [], 0
    for batch in batches:
        held.append(batch.rename_columns(["lang", "source", "text"]))
        size += batch.column(2).nbytes
        if size > TEXT_BYTES:
            yield counted(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield counted(pa.Table.from_batches(held))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(ONE * (count + 2) / (total + 2 * terms)), exactly."""
    below = total + 2 * terms
    wide = (count + 2).cast("decimal(20,0)") * F.lit(ONE).cast("decimal(10,0)")
    # Products of larger counts do not fit into 64 bits.
    exact = F.when(count < 9 * ONE, F.call_function("div", (count + 2) * ONE, below))
    return 1 + exact.otherwise(F.call_function("div", wide, below.cast("decimal(20,0)")).cast("long"))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def cell(rows: pa.Table) -> pa.Table:
    """Partial differences of all pairs of sources that one cell of the cube owns.

    Terms that none of the cell's sources uses are counted as if every source had its smallest
    share of them; the cell of the first term block adds that for all terms, others only deviations.
    """
    terms = rows["term"].combine_chunks().dictionary_encode()
    sources = rows["source"].combine_chunks().dictionary_encode()
    names, owner = sources.dictionary, np.asarray(sources.indices)
    share, block = np.asarray(rows["share"]), np.asarray(rows["source_block"])
    used = np.asarray(terms.is_valid())
    unused, side = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    unused[owner[~used]], side[owner] = share[~used], block
    shares = np.repeat(unused[:, None], len(terms.dictionary), axis=1)
    shares[owner[used], np.asarray(terms.indices.drop_null())] = share[used]
    extra = rows["terms"][0].as_py() if rows["term_block"][0].as_py() == 0 else 0

    split = rows["first_block"][0].as_py() != rows["second_block"][0].as_py()
    found = []
    for one in np.flatnonzero(side == side.min()) if split else range(len(names)):
        others = np.flatnonzero(side != side[one]) if split else np.arange(one + 1, len(names))
        p, q = shares[one], shares[others]
        least = (unused[one] - unused[others]) ** 2 // (unused[one] + unused[others])
        total = ((p - q) ** 2 // (p + q)).sum(axis=1) + (extra - len(p)) * least
        found.append((np.full(len(others), one), others, total))
    one, other, total = (np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True))
    lang = pa.array([rows["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "one": names.take(pa.array(one)), "other": names.take(pa.array(other)), "value": total})


def compare_sources(
    docs: DataFrame,
    *,
    min_docs: int = 10,
    top_terms: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    block_sources: int = BLOCK_SOURCES,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    Returns lang, source, part, item, value and rank. Part `pair` gives the difference from every
    other source of the language, part `term` the `top_terms` terms that the source uses more than its
    language does. Ranks go by value, the highest first, then by item. Terms are runs of letters and
    non-ASCII characters, with only A-Z lowered, found in at least `min_docs` documents of the
    language. Null texts, languages and sources count as empty text. A source without terms is
    compared too; a language without kept terms gives differences of 0. Other columns are not read,
    and repeated rows count as often as they occur.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)])
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = stage(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = stage(
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .drop("docs")
    )
    used = stage(counts.drop("docs").join(kept, ["lang", "term"]))
    totals = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    blocks = counts.where("term is null").groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / block_sources).alias("source_blocks"))
    sources = stage(
        counts.where("term is null")
        .select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(blocks.join(totals, "lang", "left"), "lang")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("term_blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / block_terms)))
        .withColumn("source_block", F.pmod(F.xxhash64("source"), "source_blocks"))
    )
    own = share(F.col("n"), F.col("total"), F.col("terms"))
    overall = share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    shares = stage(used.join(sources, ["lang", "source"]).withColumn("share", own).withColumn("overall", overall))

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = (
        shares.where("share > overall")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("share"), F.col("overall")).alias("value"))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= top_terms)
    )

    # Where nothing is kept, any share will do, as it is added up over no terms.
    smallest = F.when(F.col("terms") == 0, 1).otherwise(share(F.lit(0), F.col("total"), F.col("terms")))
    columns = ["lang", "source", "term", "share", "terms", "source_block", "source_blocks"]
    present = sources.withColumn("share", smallest).withColumn("term", F.lit(None).cast("string"))
    every_term_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block")
    slices = shares.select(*columns, F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")).union(
        present.select(*columns, every_term_block)
    )
    facing = F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)).alias("facing")
    cells = slices.select("*", facing).select(
        "lang", "source", "term", "share", "terms", "source_block", "term_block",
        F.least("source_block", "facing").alias("first_block"),
        F.greatest("source_block", "facing").alias("second_block"),
    )
    partial = cells.groupBy("lang", "first_block", "second_block", "term_block").applyInArrow(
        cell, "lang string, one string, other string, value long"
    )
    ends = F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    pairs = partial.groupBy("lang", *ends).agg(F.sum("value").alias("value"))
    both_ways = [F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("one", "other"), ("other", "one"))]
    differing = pairs.select("lang", F.explode(F.array(*both_ways)).alias("pair"), "value").select(
        "lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value"
    )
    return differing.withColumn("rank", F.row_number().over(best_first)).unionByName(marking)
