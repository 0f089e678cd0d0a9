"""Quality rules with a ledger of failure bits.

Every text is measured once and every rule is evaluated once. The ledger keeps
the measurements and one bit per failed rule. A policy is a version name and a
set of rules; applying one, or asking what each of its rules removes, only
needs the bits, so policies change without reading a text again.

Words are runs of characters other than ASCII white space, lines end at line
feeds. A null text counts as empty: no words, so it fails ``few_words``.
Repeated rows are judged one by one, and each gives a row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import SPACE, Texts, byte_class, mix, per_text, shingles

#: Rule name -> condition for failing, over the measurements. The position is the rule's bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_upper > n_letters",
}
BASE_RULES = ("few_words", "repeated_words")
#: Policy version -> rules whose failure removes a document.
POLICIES = {"base": BASE_RULES, "web-1": (*BASE_RULES, "symbols", "repeated_lines"), "web-2": tuple(RULES)}
DEFAULT_POLICY = "web-2"

WINDOW = 5
SYMBOLS = byte_class(b"#*$%&|<>")
UPPER = byte_class(bytes(range(65, 91)))
LETTER = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)))
CONTINUATION = byte_class(bytes(range(128, 192)))
LINE_FEED = byte_class(b"\n")
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, "
    "n_upper long, n_letters long"
)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does an equal one exist in the same text, and is it the first of those."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, ~later


def measure(texts: Texts) -> list[np.ndarray]:
    """The measurements of each text, in the order of MEASURES."""
    starts, ends = texts.runs(SPACE)
    owner = texts.owner(starts)
    windows, window_owner, first = shingles(texts.hashes(starts, ends), owner, WINDOW)
    repeated = first[_repeats(windows, window_owner)[0]]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0

    line_starts, line_ends = texts.runs(LINE_FEED)
    words_before = np.searchsorted(starts, np.concatenate((line_starts, line_ends)), "left")
    filled = words_before[: len(line_starts)] < words_before[len(line_starts) :]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = texts.owner(line_starts)
    is_first = _repeats(texts.hashes(line_starts, line_ends), line_owner)[1]

    per = lambda of, flags=None: np.bincount(of if flags is None else of[flags], minlength=texts.n)
    return [
        per(owner),
        texts.count(~(SPACE | CONTINUATION)[texts.buf]),
        texts.count(SYMBOLS[texts.buf]),
        per(line_owner),
        per(line_owner, ~is_first),
        per(owner, in_repeat),
        texts.count(UPPER[texts.buf]),
        texts.count(LETTER[texts.buf]),
    ]


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """(doc_id, measurements, failures): bit i of ``failures`` is set if rule i failed.
    With ``whole_rows`` it has the whole row in a column ``row`` instead of the id."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return per_text(docs, measure, MEASURES, whole_rows).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """True for ledger rows that keep to every rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policies: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(policy, rule, n_failed, n_only): documents that fail each rule of a
    policy, and those that the policy would keep without that rule.

    Documents are first counted per combination of failure bits, of which there
    are at most two to the power of the number of rules, whatever the input."""
    combos = rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    wanted = [
        (name, rule, mask((rule,)), mask(rules)) for name, rules in (policies or POLICIES).items() for rule in rules
    ]
    rules = F.explode(F.array(*[F.struct(*map(F.lit, w)) for w in wanted])).alias("r")
    failed = F.col("failures").bitwiseAND(F.col("r.col3"))
    of_policy = F.col("failures").bitwiseAND(F.col("r.col4"))
    return (
        combos.select("failures", "n", rules)
        .groupBy(F.col("r.col1").alias("policy"), F.col("r.col2").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(failed != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(of_policy == F.col("r.col3"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )


def judged(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The ledger with ``base_failed`` (too short or too repetitive) and ``kept`` (passes the policy too)."""
    base_failed = ~passes("base")
    return ledger(docs).select("*", base_failed.alias("base_failed"), (~base_failed & passes(policy)).alias("kept"))


def filtered(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The documents that keep to the base rules and the policy, with all their columns."""
    return ledger(docs, whole_rows=True).filter(passes("base") & passes(policy)).select("row.*")
