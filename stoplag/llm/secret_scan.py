"""Incremental secret scanning using only built-in Spark functions.

Each row is a version of a file or document, whose content is a blob identified by its SHA-256. A
ledger records the rule versions applied to each blob and their findings. Only new (blob, rule
version) pairs are scanned, so duplicates and unchanged files just need hashing until rules change.
"""

from __future__ import annotations

import codecs
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stoplag.llm.secret_rules import RULES, SecretRule
from stoplag.llm.texts import text_or_empty
from stoplag.operators.joins import lookup_join
from stoplag.sources.storage import SharedPath, new_shared_path
from stoplag.sources.tables import materialize, read_parquet_folders, store

MASK = "[REDACTED]"

_LEDGER_SCHEMAS = {
    "scanned": "blob_id binary, rule_versions array<string>",
    "findings": "blob_id binary, rule_version string, start long, end long",
}


class ScanLedger:
    """A directory with one immutable, atomically written entry per scan.

    If ``path`` is omitted, a new ledger is created in the shared directory. The ledger stores
    offsets, never the secret values.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._root = SharedPath(spark, path or new_shared_path(spark, "secret-ledger"))

    def scanned(self) -> DataFrame:
        """Return the ``rule_versions`` applied to each ``blob_id``, one row per blob and scan."""
        return self._read("scanned")

    def findings(self) -> DataFrame:
        """Return each finding's ``blob_id``, ``rule_version``, ``start`` and ``end``."""
        return self._read("findings")

    def update(self, docs: DataFrame, rules: Sequence[SecretRule]) -> None:
        """Scan each ``text`` in ``docs`` with the rules that have not been applied to it yet."""
        contents = docs.select(
            _blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        scan_history = (
            self.scanned()
            .groupBy("blob_id")
            .agg(F.collect_set("rule_versions").alias("met"))
        )
        current_versions = F.lit([rule.version for rule in rules])
        pending_versions = F.coalesce(
            F.array_except(current_versions, F.flatten("met")), current_versions
        )
        unscanned = (
            contents.select("blob_id")
            .distinct()
            .join(scan_history, "blob_id", "left")
            .select("blob_id", pending_versions.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )

        def write_entry(entry_path: str) -> None:
            pending = store(unscanned, f"{entry_path}/scanned")
            # When few blobs are pending, Spark applies the semi join before shuffling any text.
            blobs = contents.groupBy("blob_id").agg(F.first("text").alias("text"))
            to_scan = blobs.join(pending, "blob_id", "semi").join(pending, "blob_id")
            _scan_blobs(to_scan, rules).write.parquet(f"{entry_path}/findings")

        (self._root / uuid.uuid4().hex).write_once(write_entry)

    def _read(self, table: str) -> DataFrame:
        paths = [(self._root / entry / table).path for entry in self._root.names()]
        return read_parquet_folders(
            self._root.spark, StructType.fromDDL(_LEDGER_SCHEMAS[table]), paths
        )


def scan_secrets(
    docs: DataFrame, ledger: ScanLedger, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and add a ``secrets`` column with the findings in each row's ``text``.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point
    offsets. Findings are sorted by start, then by rule, and may overlap across rules.

    Null texts are treated as empty, and texts are never truncated. No id column is required, and
    duplicate rows each get their findings. An existing ``secrets`` column is overwritten. Empty
    input returns no rows.
    """
    ledger.update(docs, rules)
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", rule_position.alias("rule"), "end"))
    )

    def to_secret(finding: Column) -> Column:
        kind = F.element_at(kinds, finding.rule.cast("int"))
        return F.struct(
            kind.alias("kind"), finding.start.alias("start"), finding.end.alias("end")
        )

    by_blob = (
        ledger.findings()
        .filter(rule_position > 0)
        .groupBy(F.col("blob_id").alias("_blob_id"))
    )
    blob_secrets = materialize(
        by_blob.agg(F.transform(sorted_findings, to_secret).alias("secrets"))
    )
    keyed = docs.drop("secrets").withColumn("_blob_id", _blob_id())
    joined = lookup_join(keyed, blob_secrets, "_blob_id", "left").drop("_blob_id")
    return joined.withColumn("secrets", F.coalesce("secrets", F.array()))


def mask_secrets(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """Replace each run of overlapping or adjacent secrets in the text with a single ``mask``."""

    def redact(parts: Column) -> Column:
        # With starts and ends sorted separately, no secret lies between an end and the next start.
        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            gap_bytes = F.substring(
                parts.wide,
                4 * prev_end.cast("int") + 1,
                4 * (next_start - prev_end).cast("int"),
            )
            gap_text = F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32"
            )
            return F.when((next_start > prev_end) | (prev_end == 0), gap_text)

        return F.array_join(F.zip_with(parts.ends, parts.starts, extract_gap), mask)

    # UTF-32 is fixed-width, so slicing does not require a scan from the start of the text.
    utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
    parts = F.struct(
        utf32_bytes.alias("wide"),
        F.array_prepend(F.sort_array(secrets.end), 0).alias("ends"),
        F.array_append(secrets.start, F.octet_length(text).cast("long") + 1).alias(
            "starts"
        ),
    )
    return F.when(
        F.size(secrets) > 0, F.transform(F.array(parts), redact)[0]
    ).otherwise(text)


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Find secret spans, computing end offsets as a running sum of gap and match lengths."""
    matches = blobs.select(
        "blob_id", F.inline(F.concat(*map(_find_rule_matches, rules)))
    )
    window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    end = F.sum("advance").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        matches.withColumn("end", end)
        .filter("long_enough")
        .select(
            "blob_id",
            "rule_version",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
        )
    )


def _find_rule_matches(rule: SecretRule) -> Column:
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def to_match_record(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.whole if rule.whole_match else match.secret).alias("length"),
            (F.length(match.secret) >= rule.min_length).alias("long_enough"),
        )

    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    matches = F.transform(
        F.filter(parts, lambda match: match.whole.isNotNull()), to_match_record
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & text.contains(rule.keyword) & text.rlike(rule.pattern), matches
    ).otherwise(F.array())
