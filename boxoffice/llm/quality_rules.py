"""Quality rules by distribution divergence, with built-in functions only.

Every text is reduced to two histograms: its characters by class and the function words it uses.
Both are compared, by Jensen-Shannon distance, with references for the document's language, which
are the mean shares over all documents of that language that pass the length and repetition rules.
Every language that holds a hundredth of these documents gets references; a text in any other, or
in none, is compared with the references nearest to it. Histograms of short texts scatter more, so
the limits allow for the length, and texts below the least length are not judged by them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.sources.sink import stage

#: Frequent function words of widespread languages. Others are told by how often they use these.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "auf", "ist"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}

FUNCTION_WORDS = sorted({w for own in COMMON_WORDS.values() for w in own})

#: Character classes; what none of them covers is counted as lower case or other letters.
CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"0-9",
    "blank": r"\x20\x09-\x0D",
    "sentence": r".,;:?'\"()-",
    "symbol": r"!#*$%&|<>@=+/\\\[\]{}_~^`",
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest distance of a long text, and how much it may grow with the inverse root of the number of words.
CLASS_LIMIT = (0.13, 0.5)
WORD_LIMIT = (0.15, 1.0)
#: Languages need this share of the documents for references of their own, so there are at most 100.
OWN_REFERENCE_PERCENT = 1

GAP = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of three words that occur at least twice."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def marked(rows: Column) -> Column:
            twice = F.filter(
                rows, lambda r, k: (r.h == F.get(rows, k - 1).h).eqNullSafe(True) | (r.h == F.get(rows, k + 1).h).eqNullSafe(True)
            )
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda r: F.array(r.i, r.i + 1, r.i + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bind(ordered, marked))

    def count(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - 3)
        windows = F.transform(starts, lambda i: F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2)))
        return F.when(F.size(own) < 3, 0).otherwise(bind(windows, covered))

    return bind(words, count)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def measures(text: Column) -> Column:
    """Counts of one text as a struct: the rules' figures and both histograms."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    classes = [F.length(F.regexp_replace(text, F.lit(f"[^{c}]+"), F.lit(""))) for c in CLASSES.values()]

    def of_words(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(FUNCTION_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            bind(common, lambda own: F.array(*[F.size(own) - F.size(F.array_remove(own, w)) for w in FUNCTION_WORDS])).alias("common"),
        )

    return F.struct(
        bind(_words(text), of_words).alias("words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        F.length(text).alias("n_chars"),
        F.array(*classes).alias("classes"),
    )


def with_rest(counts: Column, total: Column) -> Column:
    """A histogram with what its counts leave of the total as a further entry, as shares."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts.cast("array<long>"), F.array(F.greatest(rest, F.lit(0)))), lambda n: n / F.greatest(total, F.lit(1)))


def js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as shares."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def references(shares: DataFrame) -> Column:
    """Mean histograms of every common language, as an array of (lang, classes, common)."""
    sizes = {"classes": len(CLASSES) + 1, "common": len(FUNCTION_WORDS) + 1}
    means = [F.array(*[F.avg(F.col(f"own_{c}")[i]) for i in range(n)]).alias(c) for c, n in sizes.items()]
    by_lang = stage(shares.where(~F.col("base_failed")).groupBy("lang").agg(F.count(F.lit(1)).alias("docs"), *means))
    least = (by_lang.agg(F.sum("docs")).first()[0] or 0) * OWN_REFERENCE_PERCENT / 100
    rows = by_lang.where((F.col("docs") >= least) & F.col("lang").isNotNull()).collect()
    if not rows:
        # Without references of any language, all documents together serve as one.
        rows = by_lang.where("lang is null").collect()
    literal = [F.struct(F.lit(r.lang).cast("string").alias("lang"), F.lit(r.classes).alias("classes"), F.lit(r.common).alias("common")) for r in rows]
    return F.array(*literal) if literal else F.array().cast("array<struct<lang:string,classes:array<double>,common:array<double>>>")


def judge(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """Measure every whole text and decide whether it stays.

    One row comes out per input row, repeated rows included: id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, class_distance, word_distance, kept. A null text has
    no words and fails. Texts of null or rare languages are compared with the nearest references. The
    distances are null only if no document passes the length and repetition rules. Of the other
    columns those in `keep` come along, as a struct `row`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = [F.struct(*[F.col(c) for c in keep]).alias("row")] if keep else []
    found = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), *row, measures(text).alias("m"))
    kept_row = ["row"] if keep else []
    flat = found.select("id", "lang", *kept_row, "m.words.*", "m.n_symbols", "m.n_dup_lines", "m.n_chars", "m.classes")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stage(flat.withColumn("base_failed", failed))

    shares = measured.select(
        "*",
        with_rest(F.col("classes"), F.col("n_chars").cast("long")).alias("own_classes"),
        with_rest(F.col("common"), F.col("n_words")).alias("own_common"),
    )

    def nearest(known: Column) -> Column:
        def compared(own: Column) -> Column:
            distances = F.transform(
                F.when(F.size(own) > 0, own).otherwise(known),
                lambda r: F.struct(
                    js_distance(F.col("own_common"), r.common).alias("word_distance"),
                    js_distance(F.col("own_classes"), r.classes).alias("class_distance"),
                ),
            )
            return F.array_min(distances)

        return bind(F.filter(known, lambda r: r.lang == F.col("lang")), compared)

    compared = shares.select("*", nearest(references(shares)).alias("nearest"))

    def beyond(distance: str, limit: tuple[float, float]) -> Column:
        return F.coalesce(F.col(f"nearest.{distance}") > limit[0] + limit[1] / F.sqrt("n_words"), F.lit(False))

    odd = beyond("class_distance", CLASS_LIMIT) | beyond("word_distance", WORD_LIMIT)
    return compared.select(
        F.col("id").alias(id_col),
        *kept_row,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "nearest.class_distance",
        "nearest.word_distance",
        (~F.col("base_failed") & ~odd).alias("kept"),
    )
