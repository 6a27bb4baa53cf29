"""Search events by words, with the best matches first.

An inverted index holds, for every word, the events that contain it and how
often.  Searches meet it word by word, and each event's score adds up over the
words, weighing rare ones higher and allowing for the text's length (BM25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.sources.sink import stage
from boxoffice.sources.snapshot import Tables

#: Weight of repeated words and of the text's length.
REPEATS, LENGTH = 1.2, 0.75
#: Words of searches found in events that one task adds up.
MATCHES_PER_TASK = 2_000_000


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def search_events(t: Tables, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best published events for every distinct text in ``search_text``.

    Places go by score, rounded to 6 decimals, then by event_id. Events that
    share no word with a search are left out."""
    texts = t.event_listings.filter("is_published").select(
        "event_id", words(F.concat_ws(" ", "title", F.coalesce("description", F.lit("")))).alias("words")
    )
    events = stage(texts.select("event_id", F.size("words").alias("length"), "words"))
    corpus = events.agg(F.count(F.lit(1)).alias("events"), F.avg("length").alias("mean_length")).first()
    index = stage(
        events.select("event_id", "length", F.explode("words").alias("word"))
        .groupBy("word", "event_id", "length")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    spread = index.groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))

    # Searches with the same words have the same results, which are worked out once, under a number:
    # the pairs of a search and an event far outnumber both, and lists of words are slow to group by.
    asked = stage(searches.filter(F.col("search_text").isNotNull()).select("search_text").distinct()
                  .withColumn("wanted", F.array_sort(F.array_distinct(words(F.col("search_text"))))))
    numbered = stage(asked.select("wanted").distinct().withColumn("search", F.monotonically_increasing_id()))
    rarity = F.log(1 + (F.lit(corpus.events) - F.col("found_in") + 0.5) / (F.col("found_in") + 0.5))
    norm = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(corpus.mean_length or 1.0))
    wanted = numbered.select("search", F.explode("wanted").alias("word"))
    weighed = stage(wanted.join(spread, "word").select("search", "word", "found_in", rarity.alias("rarity")))
    # All words of an event are in one task, which adds up its scores and passes on its best events only.
    matches = weighed.agg(F.sum("found_in")).first()[0] or 0
    by_event = index.repartition(1 + matches // MATCHES_PER_TASK, "event_id")
    worth = F.col("rarity") * (REPEATS + 1) * F.col("times") / (F.col("times") + norm)

    def scores(part: DataFrame) -> DataFrame:
        return part.join(weighed, "word").groupBy("search", "event_id").agg(F.sum(worth).alias("score"))

    best_first = Window.partitionBy("search").orderBy(F.desc(F.round("score", 6)), "event_id")
    place = F.row_number().over(best_first)
    # The k-th best score among some of the events is one that the k best of all reach at least, rounding aside.
    some = scores(by_event.filter(F.pmod(F.xxhash64("event_id"), F.lit(16)) == 0))
    reached = stage(some.withColumn("place", place).filter(F.col("place") == k).select("search", (F.col("score") - 2e-6).alias("least")))
    scored = scores(by_event).join(reached, "search", "left").filter("least IS NULL OR score >= least").drop("least")
    best = stage(scored.withColumn("place", place).filter(F.col("place") <= k))
    return (
        asked.join(numbered, "wanted")
        .join(best, "search")
        .select("search_text", F.col("place").cast("bigint").alias("place"), "event_id", "score")
    )
