"""Quality rules for web text: measured and judged once, applied and compared through bit masks.

The ledger has one row per document with its measurements and one failure bit
for each rule. A policy is a named, versioned set of rules; applying another one,
or asking what each rule of a policy costs, only reads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from runway.llm.words import NEWLINE, SHINGLE_WORDS, SPACE, Block, blocks, find_words, mix, span_hashes, windows
from runway.sources.tables import Tables

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters"]

# The rules in the order of their bits; a condition that holds is a failure.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_upper > 40 * n_letters",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
POLICIES = {
    "base": ["few_words", "repeated_passages"],
    "2025-1": ["few_words", "repeated_passages", "symbols", "repeated_lines"],
    "2025-2": list(RULES),
}
POLICY = "2025-2"


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _bytes_of("#*$%&|<>")
UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = UPPER | _bytes_of("abcdefghijklmnopqrstuvwxyz")
LINE_END = np.arange(256) == NEWLINE


def measure(block: Block) -> dict[str, np.ndarray]:
    """The measurements of each text of a block."""
    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[block.offsets])

    def places(texts: np.ndarray) -> np.ndarray:
        return np.bincount(texts, minlength=len(block))

    def own(hashes: np.ndarray, texts: np.ndarray) -> pd.Series:
        return pd.Series(mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))

    words = find_words(block)
    characters = ~SPACE[block.data] & ((block.data & 0xC0) != 0x80)
    lines = find_words(block, LINE_END)
    filled = np.concatenate([[0], np.cumsum(characters)])
    with_word = filled[lines.ends] > filled[lines.starts]
    hashes = span_hashes(block.data, lines.starts, lines.ends)[with_word]
    line_text = lines.text[with_word]

    shingles, first = windows(span_hashes(block.data, words.starts, words.ends), words.text)
    repeated = first[own(shingles, words.text[first]).duplicated(keep=False).to_numpy()]
    change = np.bincount(repeated, minlength=len(words.text) + 1)
    change[:len(words.text) + 1] -= np.bincount(repeated + SHINGLE_WORDS, minlength=len(words.text) + 1)
    return {
        "n_words": places(words.text),
        "word_chars": per_text(characters),
        "n_symbols": per_text(SYMBOLS[block.data]),
        "n_dup_lines": places(line_text[own(hashes, line_text).duplicated().to_numpy()]),
        "n_repeat_words": places(words.text[np.cumsum(change)[:-1] > 0]),
        "n_lines": places(line_text),
        "n_upper": per_text(UPPER[block.data]),
        "n_letters": per_text(LETTERS[block.data]),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = batch.schema.get_field_index("measured_text")
        for block in blocks(batch.column(kept)):
            part = batch.slice(block.first, len(block))
            found = measure(block)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(batch.num_columns) if i != kept),
                 *(pa.array(found[name], pa.int64()) for name in MEASURES)],
                [*(n for n in batch.schema.names if n != "measured_text"), *MEASURES])


def rule_ledger(docs: DataFrame, columns: dict[str, Column] | None = None, text_column: str = "text") -> DataFrame:
    """The chosen columns of each document, its measurements and ``failures``, the bits of the rules it breaks.

    ``columns`` maps output names to expressions (default: ``doc_id``). NULL and
    empty texts measure 0 everywhere and fail the rule on few words. Every row is
    judged by itself, so repeated rows and ids, and ids that are NULL, keep their rows.
    """
    columns = columns or {"doc_id": F.col("doc_id").cast("long")}
    chosen = docs.select(*(c.alias(name) for name, c in columns.items()), F.col(f"`{text_column}`").alias("measured_text"))
    measured = chosen.mapInArrow(_measure_batches, StructType(
        [f for f in chosen.schema if f.name != "measured_text"] + [StructField(m, LongType()) for m in MEASURES]))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str = POLICY) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str = POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule rejects."""
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    names = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("failures", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failing"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements and whether it passes the base rules and the current policy."""
    return rule_ledger(Tables(spark, folder).read("documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures")
