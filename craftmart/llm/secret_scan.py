"""Secret scanning with a ledger of contents already seen.

Every version of every file is addressed by the SHA-256 of its text. The
ledger remembers which (content, rule version) pairs were scanned and what was
found. A run scans only pairs the ledger lacks, each content once however many
paths hold it, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and don't overlap; one whose
    ``group`` is shorter than ``least`` characters is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = 0

    @property
    def version(self) -> str:
        """Changes whenever the rule can find something else."""
        return hashlib.sha256(repr((self.pattern, self.group, self.least, self.flags)).encode()).hexdigest()[:16]


# Without re.ASCII, ignoring case would also accept letters such as the long s.
_ANY_CASE = re.ASCII | re.IGNORECASE

# The order here is the order of kinds at equal starts. A run of hexadecimal
# digits can only match as a whole, so its length is part of the pattern.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, flags=_ANY_CASE),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

FINDINGS = "digest string, rule string, kind string, start int, stop int"


def blob_digest(text: str = "text"):
    """The content address; a NULL text counts as an empty one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _scanner(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(r, r.version, re.compile(r.pattern, r.flags)) for r in rules]
        for batch in batches:
            rows: list[tuple] = []
            for digest, wanted, text in zip(*(batch[c].to_pylist() for c in ("digest", "rules", "text")), strict=True):
                for rule, version, pattern in compiled:
                    if version not in wanted:
                        continue
                    # One row without a span records that the pair was scanned.
                    rows.append((digest, version, rule.kind, None, None))
                    rows += [(digest, version, rule.kind, m.start(), m.end()) for m in pattern.finditer(text or "")
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int32()] * 2, strict=True)],
                ["digest", "rule", "kind", "start", "stop"])

    return run


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None = None,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows to append to the ledger: for each content in ``versions`` (column
    ``text``) and each rule version not scanned before, one row without a span
    and one per finding. Appending them makes the next run skip these pairs.
    """
    current = [r.version for r in rules]
    blobs = versions.select(blob_digest().alias("digest"), "text")
    wanted = F.array(*[F.lit(v) for v in current])
    if ledger is None:
        todo = blobs.withColumn("rules", wanted)
    else:
        done = (ledger.where(F.col("start").isNull() & F.col("rule").isin(current))
                .groupBy("digest").agg(F.collect_set("rule").alias("done")))
        todo = (blobs.join(done, "digest", "left")
                .select("digest", "text", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
                        .alias("rules"))
                .where(F.size("rules") > 0))
    # Copies meet at their digest's partition, one row of each task's at most.
    return todo.dropDuplicates(["digest"]).select("digest", "rules", "text").mapInArrow(_scanner(rules), FINDINGS)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with a column ``findings``: the spans of its content under
    the current rules, an array of (start, rank, kind, stop) by start, then by
    the rules' order. Offsets are code points, ends exclusive. Contents
    without a finding, NULL and empty texts get an empty array; repeated rows
    are kept and each gets the findings.
    """
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    found = (ledger.where(F.col("start").isNotNull() & F.col("rule").isin([r.version for r in rules]))
             .groupBy("digest")
             .agg(F.array_sort(F.collect_set(F.struct("start", rank[F.col("rule")].alias("rank"), "kind", "stop")))
                  .alias("findings")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int>>")
    return (versions.withColumn("digest", blob_digest()).join(found, "digest", "left")
            .withColumn("findings", F.coalesce("findings", none)))
