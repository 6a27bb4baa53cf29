"""Secrets in every version of every document, found through an incremental ledger of texts.

Each text is a blob, named by the SHA-256 of its content. The ledger records which rules a blob has
been scanned with and what they found. A scan looks only at pairs of blob and rule version that the
ledger doesn't hold yet, once however many documents share the text, and then joins the findings
back to all documents. A changed rule gets a new version, so that only this rule runs again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.sources.sink import stage


@dataclass(frozen=True)
class Rule:
    """Matches of a pattern, leftmost and without overlap, whose group `part` has at least `least` characters.

    With `any_case`, ASCII letters match in either case. Texts without any of `words` in lower case are
    not searched; a pattern that starts with fixed text needs none.
    """

    kind: str
    pattern: str
    least: int = 1
    part: int = 0
    any_case: bool = False
    words: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}-{zlib.crc32(repr(self).encode()):08x}"

    def finder(self) -> Callable[[str, str], list[tuple[int, int]]]:
        find = re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0)).finditer

        def run(text: str, lowered: str) -> list[tuple[int, int]]:
            if self.words and not any(w in lowered for w in self.words):
                return []
            return [m.span() for m in find(text) if m.end(self.part) - m.start(self.part) >= self.least]

        return run


#: Values assigned to a name that says secret, cloud access keys and long hexadecimal strings.
FIXED_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        part=2,
        any_case=True,
        words=("passw", "secret", "token", "apikey", "api_key"),
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that name themselves: private key blocks, and tokens whose service gives them a prefix.
NAMED_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[0-9A-Za-z-]{20,}"),
    Rule("payment_key", r"sk_live_[0-9A-Za-z]{24,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = FIXED_RULES + NAMED_RULES

SPANS = "array<struct<start:int,rule:string,end:int>>"
LEDGER = f"blob binary, rules array<string>, found {SPANS}"


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the ledger: a blob, the rule versions it was scanned with, and what they found."""
    try:
        return spark.read.schema(LEDGER).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _scan(rules: tuple[Rule, ...]):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.string()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [r.finder() for r in rules]
        for batch in batches:
            done, found = [], []
            for wanted, text in zip(batch.column(1), batch.column(2), strict=True):
                text, wanted = text.as_py(), wanted.as_py()
                lowered = text.lower()
                done.append([rules[r].version for r in wanted])
                found.append([{"start": a, "rule": rules[r].version, "end": b} for r in wanted for a, b in finders[r](text, lowered)])
            columns = [batch.column(0), pa.array(done, pa.list_(pa.string())), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["blob", "rules", "found"])

    return run


def scan_secrets(
    docs: DataFrame, ledger: str, *, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets of every whole text, scanning only what the ledger in the folder `ledger` lacks.

    One row comes out per input row, repeated rows and null ids included: id, blob (the text's SHA-256)
    and `found`, an array of (start, rule, end) ordered by start and rule, where rule is the place in
    `rules`. Places count code points, ends are exclusive. A null text counts as empty. Other columns
    are not read. New findings are added to the ledger, which is created if needed; a scan that fails
    adds nothing, and one that is repeated scans nothing.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob"), text.alias("text"))
    versions = stage(texts.select("id", "blob"))

    current = F.array(*[F.lit(r.version) for r in rules])
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    numbers = F.array(*[F.lit(n) for n in range(len(rules))])
    unseen = F.filter(numbers, lambda n: ~F.coalesce(F.array_contains("seen", F.get(current, n)), F.lit(False)))
    # One of the documents that share a blob lends its text; rows that repeat its id are scanned as well.
    lenders = versions.groupBy("blob").agg(F.min("id").alias("lender")).join(seen, "blob", "left")
    wanted = stage(lenders.select("blob", "lender", unseen.alias("wanted")).where(F.size("wanted") > 0))
    lent = texts.join(wanted, (texts.blob == wanted.blob) & texts.id.eqNullSafe(wanted.lender)).select(wanted.blob, "wanted", "text")
    lent.mapInArrow(_scan(rules), LEDGER).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)

    place = F.array_position(current, F.col("span.rule")).cast("int") - 1
    span = F.struct(F.col("span.start").alias("start"), place.alias("rule"), F.col("span.end").alias("end"))
    spans = read_ledger(spark, ledger).select("blob", F.explode("found").alias("span")).where(place >= 0)
    # Scans that ran at the same time may both have entered a blob; they found the same.
    findings = stage(spans.groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("found")))
    found = F.coalesce("found", F.array().cast("array<struct<start:int,rule:int,end:int>>"))
    return versions.join(findings, "blob", "left").select(F.col("id").alias(id_col), "blob", found.alias("found"))


def described(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """kind:start:end of all spans, comma-joined."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.rule), s.start, s.end)), ",")
