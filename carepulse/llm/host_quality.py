"""Quality rules for documents, and verdicts on whole hosts.

A document fails by its own words: too few of them, or most of them in repeated phrases.  What
its host's other documents are like counts as well: rule failures are summed up by host, and
each host's failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
them, so that a host with few documents isn't judged by chance.  Hosts that fail more often
than not lose all documents.

Texts are measured by SQL functions alone, within their rows; only the measures are grouped
and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.tables import stored

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_HOST_FAILURES = 0.5


def measure(documents: DataFrame, *more: Column) -> DataFrame:
    """doc_id, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and ``more``
    columns of every document.

    Words are runs without white space.  n_dup_lines counts lines with a word that equal an
    earlier line, n_repeat_words the words in three-word phrases that the text has at least twice.
    A NULL text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = documents.select(F.struct("doc_id", "source", *more).alias("given"), text.alias("text")).withColumn("words", F.expr(f"filter(split(text, r'{SPACE}'), w -> w != '')"))
    lines = F.expr(f"filter(split(text, '\\n'), line -> line rlike r'[^ \\x09-\\x0D]')")
    measured = with_words.select(
        "given",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS.strip("[]"), ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.expr("transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)), i -> xxhash64(words[i], words[i + 1], words[i + 2]))").alias("phrases"),
    )
    # Sorted by hash and position, equal phrases stand side by side.
    measured = measured.withColumn("sorted", F.expr("sort_array(transform(phrases, (h, i) -> struct(h as h, i as i)))"))
    same = "(i > 0 and sorted[i - 1].h = x.h) or (i < size(sorted) - 1 and sorted[i + 1].h = x.h)"
    measured = measured.withColumn("repeated", F.expr(f"filter(transform(sorted, (x, i) -> if({same}, x.i, -1)), x -> x >= 0)"))
    covered = "aggregate(sort_array(repeated), named_struct('n', 0L, 'next', 0L), (s, i) -> named_struct('n', s.n + i + 3 - greatest(i, s.next), 'next', i + 3L), s -> s.n)"
    return measured.withColumn("n_repeat_words", F.expr(covered)).drop("phrases", "sorted", "repeated").select("given.*", *(c for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))


def host_verdicts(measured: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(source, failure_rate, host_kept): shrunk failure rates and what follows from them."""
    hosts = measured.where("source is not null").groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = stored(hosts, "hosts")
    # Moments of the hosts' rates, less the variance that chance alone gives, fix the prior.
    rate = F.col("failed") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).collect()[0]
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    between = max((spread or 0.0) - mean * (1 - mean) * (chance or 0.0), 1e-6)
    weight = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.select("source", shrunk.alias("failure_rate"), (shrunk <= max_failures).alias("host_kept"))


def judge_documents(documents: DataFrame, *more: Column) -> DataFrame:
    """The measures of every document and ``more`` columns, with base_failed, failure_rate of its
    host and kept.

    ``documents`` needs doc_id, text and source (the host); other columns are ignored.  Repeated
    rows are judged one by one.  A document without host is judged by its own words alone, and an
    empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(documents, *more).withColumn("base_failed", failed), "document-measures")
    judged = measured.join(stored(host_verdicts(measured), "host-verdicts"), "source", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).drop("host_kept")


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows that are kept, with all their columns."""
    return judge_documents(documents, F.struct("*").alias("document")).where("kept").select("document.*")
