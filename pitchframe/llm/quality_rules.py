"""Quality rules for documents, judged together with the host that serves them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.storage import saved

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _holding(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words that the text holds twice or more."""
    def covered(places: Column) -> Column:
        upto = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1), p + WINDOW) - p))
        return F.aggregate(upto, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: (w["h"] == F.get(ordered, k + 1)["h"]) | (w["h"] == F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"]) & (k > 0))
        return _holding(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    def counted(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _holding(ordered, repeated)).otherwise(F.lit(0).cast("long"))

    def windows(hashed: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashed) - WINDOW + 1), lambda k: F.xxhash64(F.slice(hashed, k, F.lit(WINDOW))))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _holding(hashed, lambda h: _holding(windows(h), counted))).otherwise(F.lit(0).cast("long"))


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """What the rules look at: (doc, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    Words stand between ASCII white space.  A line counts if it has a word, and
    as repeated if an earlier line of the text equals it.  A null text has
    zeros throughout.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc"), docs[host_col].cast("string").alias("host"), text.alias("text"))
    split = rows.select("doc", "host", "text", F.filter(F.split("text", BLANKS), lambda w: w != "").alias("words"),
                        F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0).alias("lines"))
    return split.select(
        "doc", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))


def broken_rules() -> dict[str, Column]:
    """Rules over the columns of ``measure_texts``, true where a text breaks them.

    The first two condemn a text by themselves; the others only count against
    its host, as good texts break them now and then.
    """
    n = F.col("n_words")
    return {
        "too_short": n < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * n,
        "odd_word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "many_symbols": 10 * F.col("n_symbols") > n,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


def host_verdicts(judged: DataFrame, most_failures: float = 0.5) -> DataFrame:
    """Failure rate of each host, shrunk towards all hosts' mean: (host, documents, failures, rate, host_kept).

    ``judged`` has (host, failed).  A beta prior is fitted to the hosts' rates
    by moments: where they differ no more than chance allows, all hosts get the
    mean; the more they differ, the more each one's own documents count.  A
    host with few documents stays near the mean.  Hosts whose rate is above
    ``most_failures`` are refused; a null host is a host of its own.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    hosts = saved(hosts, "quality-rules")
    n, x = F.col("documents").cast("double"), F.col("failures").cast("double")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"), F.sum(x).alias("x"), F.sum(x * x / n).alias("xx"))
    mean = F.col("x") / F.col("n")
    chance = mean * (1 - mean)
    # Variance between hosts beyond what drawing documents at random would give.
    spread = (F.col("xx") - F.col("n") * mean * mean - (F.col("hosts") - 1) * chance) / F.nullif(F.col("n") - F.col("nn") / F.col("n"), F.lit(0.0))
    prior = sums.select(mean.alias("mean"), F.when(spread > 0, F.greatest(F.lit(0.0), chance / spread - 1)).alias("strength"))
    shrunk = F.coalesce((x + F.col("mean") * F.col("strength")) / (n + F.col("strength")), F.col("mean"))
    rated = hosts.crossJoin(F.broadcast(prior)).select("host", "documents", "failures", shrunk.alias("rate"))
    return rated.withColumn("host_kept", F.col("rate") <= most_failures)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", most_failures: float = 0.5) -> DataFrame:
    """Apply the rules to every document, then its host's verdict.

    Returns one row per input row: the columns of ``measure_texts``, ``broken``
    (names of the broken rules), ``base_failed``, ``host_rate`` and ``kept``.
    A document is kept if it passes the base rules and its host is not refused.
    """
    rules = broken_rules()
    measured = measure_texts(docs, id_col, text_col, host_col)
    names = F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]), lambda r: r.isNotNull())
    judged = saved(measured.withColumn("broken", names).withColumn("base_failed", rules["too_short"] | rules["repetitive"]), "quality-rules")
    verdicts = saved(host_verdicts(judged.select("host", (F.size("broken") > 0).alias("failed")), most_failures), "quality-rules")
    of_host = verdicts.select(F.col("host").alias("of"), F.col("rate").alias("host_rate"), "host_kept")
    joined = judged.join(of_host, F.col("host").eqNullSafe(F.col("of")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("of", "host_kept")
