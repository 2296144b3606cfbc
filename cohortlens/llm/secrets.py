"""Secret scans with an incremental ledger of text versions.

Every text version is a blob, addressed by the SHA-256 of its content. A scan
looks only at pairs of blob and rule version that the ledger does not hold yet,
so copies are scanned once, and a corpus that grows or a rule that changes costs
only what is new. Findings are joined back to every document that holds the blob.

The ledger is a Parquet table with one row per blob and scan. Each scan appends
to it in one job; a scan that is stopped before its commit leaves no rows and is
simply run again, and repeated rows of a blob do no harm.

Rules match leftmost and without overlap, each on its own; positions count code
points, ends are exclusive. Null texts are scanned as empty ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.expressions import bind, text_of, unused
from cohortlens.sources.storage import path_exists

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern of secrets; a changed rule needs a new version to be scanned again."""

    kind: str
    pattern: str
    version: int = 1
    value_group: int = 0  # the group whose length counts
    min_length: int = 1
    hints: tuple[str, ...] = ()  # lower-case strings, one of which every match holds

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
        hints=("passw", "secret", "token", "api"),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", hints=("akia",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
)


def _spans_of(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule's matches: the pieces between matches and the matches add up to positions."""

    def located(matches: Column) -> Column:
        steps = F.arrays_zip(F.transform(F.split(text, rule.pattern), lambda p: F.length(p)).alias("gap"), matches.alias("match"))
        placed = F.aggregate(
            F.slice(steps, F.lit(1), F.size(matches)),
            F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
            lambda done, step: bind(
                done["at"] + step["gap"],
                lambda start: bind(
                    start + F.length(step["match"]),
                    lambda end: F.struct(
                        end.alias("at"),
                        F.when(
                            F.length(F.regexp_extract(step["match"], rule.pattern, rule.value_group)) >= rule.min_length,
                            F.array_append(
                                done["spans"],
                                F.struct(
                                    start.alias("start"),
                                    F.lit(rank).alias("rank"),
                                    end.alias("end"),
                                    F.lit(rule.kind).alias("kind"),
                                    F.lit(rule.key).alias("rule"),
                                ),
                            ),
                        )
                        .otherwise(done["spans"])
                        .alias("spans"),
                    ),
                ),
            ),
        )
        return placed["spans"]

    found = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    none = F.array().cast(_SPANS)
    return F.when(text.rlike(rule.pattern), bind(found, located)).otherwise(none)


def _hinted(lowered: Column, rule: SecretRule) -> Column:
    return reduce(or_, [lowered.contains(h) for h in rule.hints]) if rule.hints else F.lit(True)


def scan_blobs(blobs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Scan ``blob``, ``text`` for the rules whose keys are not in ``seen``; returns ledger rows."""
    none = F.array().cast(_SPANS)

    def all_spans(lowered: Column) -> Column:
        return F.concat(
            *[
                F.when(~F.array_contains("seen", r.key) & _hinted(lowered, r), _spans_of(F.col("text"), r, k)).otherwise(none)
                for k, r in enumerate(rules)
            ]
        )

    return blobs.select(
        "blob",
        F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen").alias("scanned"),
        bind(F.lower("text"), all_spans).alias("spans"),
    )


def _blob(text_col: str) -> Column:
    return F.unhex(F.sha2(text_of(text_col), 256))


def update_ledger(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Scan what the ledger lacks, append it there, and return the ledger."""
    spark = docs.sparkSession
    blobs = docs.select(_blob(text_col).alias("blob"), text_of(text_col).alias("text"))
    nothing = F.array().cast("array<string>")
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("scanned"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", nothing))
        blobs = blobs.where(F.size(F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen")) > 0)
    else:
        blobs = blobs.withColumn("seen", nothing)
    scan_blobs(blobs.dropDuplicates(["blob"]), rules).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Add ``secrets`` to each document: its spans in order of start, then rule (empty if none).

    Findings of rules or versions that are not asked for are left out. A document
    column named ``secrets`` is replaced.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    table = update_ledger(docs, ledger, text_col, rules).where(F.arrays_overlap("scanned", keys))
    found = (
        table.select("blob", F.explode("spans").alias("span"))
        .where(F.array_contains(keys, F.col("span.rule")))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("span")).alias("secrets"))
    )
    blob = unused(docs, "_blob")
    marked = docs.drop("secrets").withColumn(blob, _blob(text_col))
    return (
        marked.join(found.withColumnRenamed("blob", blob), blob, "left")
        .withColumn("secrets", F.coalesce("secrets", F.array().cast(_SPANS)))
        .drop(blob)
    )


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with its spans, sorted by start, replaced by a mask; overlapping spans share one."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .alias("out"),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        bind(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    )
