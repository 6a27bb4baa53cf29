"""Plain keys against the comparison they stand for. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxoffice.functions.text import text_key
from boxoffice.operators.relations import special_text_keys, with_plain_key


def groups(rows, key: str) -> set[frozenset[int]]:
    found = rows.groupBy(key).agg(F.collect_set("id").alias("ids")).collect()
    return {frozenset(r.ids) for r in found}


def keyed(spark, texts: list[str | None]):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return with_plain_key(rows, "text", "key", special_text_keys(rows.select("text")), "id").withColumn("collated", text_key("text"))


def test_printable_ascii_differs_only_by_case(spark):
    shown = [chr(c) for c in range(0x20, 0x7F)]
    rows = keyed(spark, ["", *shown, *(a + b for a in shown for b in shown)])
    assert rows.schema["key"].dataType.simpleString() == "string"
    assert groups(rows, "key") == groups(rows, "collated")


def test_special_texts_keep_their_equals(spark):
    texts = [None, "", "Zoe", "zoë", "ZOE", "Zoë ", "zoe ", "Ǆ", "straße", "STRASSE", "æon", "aeon", "ﬁn", "fin", "１２", "12", "é", "è", "ж", "Ж", "\u200b", "a\u200bb", "ab", "ab\n", "a\x00b", "İ", "i", "中"]
    rows = keyed(spark, texts)
    assert groups(rows, "key") == groups(rows, "collated")
