"""Quality rules judged per document and per host.

Every document is measured and held to fixed rules. Rule failures are then
counted per host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, and the verdict on
the host is joined back to its documents: a host whose documents nearly all
fail loses the few that happen to pass as well. Too many symbols or repeated
lines count towards the host only, as clean tables and code have them too.

The limit for a host is fixed, not relative to other hosts: where no host
fails in nearly all of its documents none is rejected, as a passing document
is worth keeping even beside many that fail.

Odd input: a null text counts as empty and so fails; documents without a
host share one null host; repeated rows are judged and counted one by one;
an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import encoded_texts, map_documents
from touchline.sources.store import new_store, stable

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long"
)
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """What a document must satisfy, and when a whole host is given up."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.9


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    distinct = set(windows)
    if len(distinct) == len(windows):
        return 0
    seen: set = set()
    again: set = set()
    for window in windows:
        (again if window in seen else seen).add(window)
    count = covered = 0
    for at, window in enumerate(windows):
        if window in again:
            count += at + 3 - max(at, covered)
            covered = at + 3
    return count


def measure(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The values of ``MEASURES`` for one encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def _measure_batch(texts: pa.Array) -> dict[str, list]:
    columns = zip(*map(measure, encoded_texts(texts)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    return dict(zip(names, columns))


def measured(
    docs: DataFrame, keep: list[str], host: str = "source", limits: Limits = Limits()
) -> DataFrame:
    """``document`` (the ``keep`` columns), ``host``, the measures and the rules failed.

    ``base_failed`` marks documents that are too short or mostly repeat
    themselves; ``failed`` adds those with too many symbols or repeated lines.
    """
    rows = map_documents(docs, _measure_batch, MEASURES, list(dict.fromkeys([*keep, host])))
    base_failed = (F.col("n_words") < limits.min_words) | (
        F.col("n_repeat_words") > limits.max_repeat_share * F.col("n_words")
    )
    return rows.withColumn("host", F.col("document")[host]).withColumns(
        {
            "base_failed": base_failed,
            "failed": base_failed
            | (F.col("n_symbols") > limits.max_symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > limits.max_dup_line_share * F.col("n_lines")),
        }
    )


def beta_prior(mean: float, variance: float, chance: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior behind observed rates.

    ``chance`` is the average of 1 / documents over the hosts. Of the variance
    ``mean * (1 - mean)`` of single documents, rates keep the share ``chance``
    by luck, and of the rest the part in which hosts really differ.
    """
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    differing = 0.0
    if chance < 1:
        differing = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
    return mean, min(max(1 / max(differing, 1e-6) - 1, 2.0), 1000.0)


def host_verdicts(rows: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate, and whether it is rejected.

    The beta prior follows from the mean and variance of the hosts' own rates,
    less the variance that chance alone gives rates of so few documents. So a
    host with few documents stays near the common rate and one with many is
    judged by its own.
    """
    hosts = stable(
        rows.groupBy("host").agg(
            F.count(F.lit(1)).alias("host_docs"),
            F.sum(F.col("failed").cast("long")).alias("host_failures"),
        )
    )
    rate = F.col("host_failures") / F.col("host_docs")
    found = hosts.agg(
        F.avg(rate).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("host_docs")).alias("chance"),
    ).first()
    mean, strength = beta_prior(found["mean"] or 0.0, found["variance"] or 0.0, found["chance"] or 1.0)
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    verdicts = hosts.withColumn("host_failure_rate", shrunk).withColumn(
        "host_rejected", F.col("host_failure_rate") > limits.max_host_failure_rate
    )
    # Spark knows the size of a stored table, and joins a small one without moving the documents.
    path = new_store(rows.sparkSession, "hosts")
    verdicts.write.parquet(path)
    return rows.sparkSession.read.schema(verdicts.schema).parquet(path)


def judged(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """``rows`` with their host's verdict and ``kept``."""
    verdicts = hosts.withColumnRenamed("host", "judged_host")
    joined = rows.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    return joined.drop("judged_host").withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_rejected")
    )


def kept_documents(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    hosts = host_verdicts(measured(docs, [], host, limits), limits)
    rows = judged(measured(docs, docs.columns, host, limits), hosts)
    return rows.where("kept").select(*[F.col("document")[name].alias(name) for name in docs.columns])
