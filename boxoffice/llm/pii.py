"""Personal data in texts: fixed formats, and further identifiers found through their contexts.

Emails, IP addresses, card and phone numbers are matched by format. They then serve as seeds of a
bootstrapped extraction. The word before an identifier, alone and together with the word after it,
is its lexical pattern, whatever the identifier looks like. Patterns and the identifiers seen with
them are a graph: a pattern is as trustworthy for a kind as its identifiers are on average, an
identifier that is no seed as the patterns are that start with other words. After a few rounds over
that graph, trusted patterns propose what they surround: it is reported too if it could be of the
pattern's kind, such as a local number after "phone". Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.llm.quality_rules import bind
from boxoffice.sources.sink import stage

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and the look-behind at the start keep matching linear in the text's length.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Anything written like an identifier: a number, also in groups, or a word with a digit or an address sign in it.
IDENTIFIER = (
    r"(?<![A-Za-z0-9_@%+.-])(?:[(+]?+[0-9]++(?:[ ().-]{1,2}+[0-9]++)*+|[A-Za-z_%+.-]*+(?:[0-9]|(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9]))"
    r"(?:(?:[@%+._:-]*+| ?[(\[]at[)\]] ?)[A-Za-z0-9]++)*+"
)
MIN_IDENTIFIER = 7
#: What an identifier of each kind may look like where a trusted pattern announces it, in at most MAX_LOOSE characters.
LOOSE = {
    "email": r"^[A-Za-z0-9._%+-]+(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9][A-Za-z0-9.-]*$",
    "ip": r"^(?:[0-9]+(?:\.[0-9]+){3,}|[0-9A-Fa-f]+:[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*)$",
    "card": r"^[0-9](?:[ -]?[0-9]){11,18}$",
    "phone": r"^(?![0-9]{4}-[0-9]{2}-[0-9]{2}$)[(+]?[0-9](?:[ ().-]{0,2}[0-9]){6,14}$",
}
MAX_LOOSE = 64

PATTERN = ["before", "after"]
ROUNDS = 3
#: A pattern is trusted for a kind when it has this many different seeds of it and this confidence.
MIN_SEEDS = 10
TRUSTED = 0.6


def prefix_sums(values: Column) -> Column:
    """Running totals of an array, in a logarithmic number of passes."""

    def add(sums: Column, k: Column) -> Column:
        back = F.pow(F.lit(2), k).cast("int")
        return F.transform(sums, lambda x, i: x + F.when(i >= back, F.get(sums, i - back)).otherwise(0))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
    return F.when(F.size(values) < 2, values).otherwise(F.aggregate(passes, values, add))


def matches(text: Column, pattern: str, kind: int, valid) -> Column:
    """Valid matches of a pattern, leftmost and without overlap, with their places in code points."""

    def located(found: Column) -> Column:
        def placed(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
            return bind(
                prefix_sums(steps),
                lambda ends: F.transform(
                    found,
                    lambda m, i: F.struct(
                        (F.get(ends, i) - F.length(m)).alias("start"),
                        F.lit(kind).alias("kind"),
                        F.get(ends, i).alias("end"),
                        m.alias("word"),
                        F.lower(F.regexp_extract(F.right(F.get(gaps, i), F.lit(40)), r"([\p{L}\p{N}]++)[^\p{L}\p{N}]*+$", 1)).alias("before"),
                        F.lower(F.regexp_extract(F.left(F.get(gaps, i + 1), F.lit(40)), r"^[^\p{L}\p{N}]*+([\p{L}\p{N}]++)", 1)).alias("after"),
                    ),
                ),
            )

        return F.filter(bind(F.split(text, pattern, -1), placed), lambda m: valid(m.word))

    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(every, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(no_matches()))


def no_matches() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int,word:string,before:string,after:string>>")


def _digits(word: Column) -> Column:
    return F.length(F.regexp_replace(word, "[^0-9]", ""))


def fixed_formats(text: Column) -> Column:
    """All base matches of a text in one array."""

    def short_parts(word: Column) -> Column:
        return F.forall(
            F.split(word, r"\."),
            lambda part: bind(F.ltrim(part, F.lit("0")), lambda n: (F.length(n) <= 3) & (F.coalesce(F.when(F.length(n) <= 3, n).try_cast("int"), F.lit(0)) <= 255)),
        )

    def card(word: Column) -> Column:
        return bind(F.regexp_replace(word, "[ -]", ""), lambda n: F.length(n).between(12, 19) & F.call_function("luhn_check", n))

    empty = no_matches()
    return F.concat(
        F.when(text.contains("@"), matches(text, EMAIL, 0, lambda w: F.lit(True))).otherwise(empty),
        matches(text, IP, 1, short_parts),
        matches(text, CARD, 2, card),
        F.when(text.contains("+"), matches(text, PHONE, 3, lambda w: _digits(w).between(9, 15))).otherwise(empty),
    )


def could_be(word: Column, kind: Column) -> Column:
    """Whether a word may be an identifier of a kind that its surroundings announce."""
    fits = F.lit(False)
    for k, pattern in enumerate(LOOSE.values()):
        fits = F.when(kind == k, word.rlike(pattern)).otherwise(fits)
    return (F.length(word) <= MAX_LOOSE) & fits


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """(before, after, kind, confidence) of trusted patterns, from distinct `edges` (before, after, word, kind; kind null for words that are no seeds)."""
    seeds = [F.count_if(F.col("kind") == k) for k in range(len(KINDS))]
    most = F.greatest(*[F.struct(n.alias("seeds"), F.lit(k).alias("kind")) for k, n in enumerate(seeds)])
    counted = edges.groupBy(*PATTERN).agg(F.count(F.lit(1)).alias("words"), most.alias("most"))
    patterns = stage(counted.select(*PATTERN, "words", "most.*").where(F.col("seeds") >= MIN_SEEDS))
    proposed = edges.where("kind is null").drop("kind").join(patterns.select(*PATTERN, "kind"), PATTERN)
    proposed = stage(proposed.where(could_be(F.col("word"), F.col("kind"))))
    scored = patterns.withColumn("confidence", F.col("seeds") / F.col("words"))
    for _ in range(ROUNDS - 1):
        known = proposed.join(scored.select(*PATTERN, "confidence"), PATTERN)
        own = known.groupBy("word", "kind", "before").agg(F.max("confidence").alias("own"))
        total = own.groupBy("word", "kind").agg(F.sum("own").alias("total"), F.count(F.lit(1)).alias("befores"))
        # A pattern gains nothing from words that only it, or its like, vouches for.
        others = F.when(F.col("befores") > 1, (F.col("total") - F.col("own")) / (F.col("befores") - 1)).otherwise(0.0)
        trust = own.join(total, ["word", "kind"]).select("word", "kind", "before", others.alias("trust"))
        gained = proposed.join(trust, ["word", "kind", "before"]).groupBy(*PATTERN).agg(F.sum("trust").alias("gain"))
        confidence = (F.col("seeds") + F.coalesce("gain", F.lit(0.0))) / F.col("words")
        scored = stage(patterns.join(gained, PATTERN, "left").select(*patterns.columns, confidence.alias("confidence")))
    return scored.where(F.col("confidence") >= TRUSTED).select(*PATTERN, "kind", "confidence")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Personal data of every whole text.

    One row comes out per input row, repeated rows included: id, `base` and `found`, arrays of
    (start, kind, end) ordered by start and kind. Places count code points, ends are exclusive and
    kinds number KINDS. `base` holds the fixed formats, `found` these and the identifiers that
    trusted patterns add. A null text has none. Of the other columns those in `keep` come along,
    as a struct `kept`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = matches(text, IDENTIFIER, -1, lambda w: F.length(w) >= MIN_IDENTIFIER)
    kept = [F.struct(*[F.col(c) for c in keep]).alias("kept")] if keep else []
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *kept, fixed_formats(text).alias("base"), others.alias("others")
        )
    )
    spans = rows.where((F.size("base") > 0) | (F.size("others") > 0)).select("row", F.explode(F.concat("base", "others")).alias("s")).select("row", "s.*")
    # A word that overlaps a fixed format is that seed, not a further identifier.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    seed = F.col("kind") >= 0
    clear = (
        spans.withColumn("ended", F.max(F.when(seed, F.col("end"))).over(earlier))
        .withColumn("begins", F.min(F.when(seed, F.col("start"))).over(later))
        .where(seed | (F.coalesce("ended", F.lit(0)) <= F.col("start")) & (F.col("begins").isNull() | (F.col("begins") >= F.col("end"))))
    )
    # The word before alone, and together with the word after.
    around = F.explode(F.array(F.lit(""), "after")).alias("after")
    named = stage(
        clear.where("before != ''").select("row", "start", "end", "word", F.when(seed, F.col("kind")).alias("kind"), "before", around).distinct()
    )
    edges = stage(named.groupBy(*PATTERN, "word").agg(F.min("kind").alias("kind")))
    # Stored, so that Spark knows how few they are and broadcasts them instead of moving every text.
    added = stage(
        named.where("kind is null")
        .drop("kind")
        .join(trusted_patterns(edges), PATTERN)
        .where(could_be(F.col("word"), F.col("kind")))
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "best.kind", "end")).alias("added"))
    )
    plain = F.transform("base", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    every = rows.select("row", "id", *(["kept"] if keep else []), F.array_sort(plain).alias("base")).join(added, "row", "left")
    found = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return every.select(F.col("id").alias(id_col), *(["kept"] if keep else []), "base", found.alias("found"))


def described(spans: Column) -> Column:
    """kind:start:end of all spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done.at + 1, s.start - done.at)
        parts = F.when(s.start >= done.at, F.concat(done.parts, F.array(gap, F.get(names, s.kind)))).otherwise(done.parts)
        return F.struct(F.greatest(done.at, s.end).alias("at"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))
