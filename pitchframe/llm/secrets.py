"""Credentials in texts, and who owns them across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.storage import saved

#: kind: pattern, its group with the credential, least length of that group
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Runs that are too short are passed over in the scan, where dropping them later gives the same matches.
SCANS = {"assign": PATTERNS["assign"][0], "access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}


def _found(kind: str) -> Column:
    """Array of (kind, k, gap, match, value): the k-th match, with the length of the text since the one before."""
    pattern, (_, group, _) = SCANS[kind], PATTERNS[kind]
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else matches
    rows = F.transform(
        F.arrays_zip(matches.alias("m"), values.alias("v"), F.slice(F.split("text", pattern, -1), 1, F.size(matches)).alias("gap")),
        lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("k"), F.length(x["gap"]).alias("gap"),
                              F.length(x["m"]).alias("width"), x["v"].alias("value")))
    return F.when(F.regexp(F.col("text"), F.lit(pattern)), rows)


def credential_matches(texts: DataFrame) -> DataFrame:
    """Credentials in (key, owner, repo, text): one row per match with start, end and value, in code points.

    Matches of a kind are leftmost and do not overlap; those that are too
    short are dropped.  The text between two matches and the matches
    themselves are measured, and running sums per text and kind give places.
    """
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in PATTERNS.items() for x in (kind, n)])
    found = F.concat(*[F.coalesce(_found(kind), F.array().cast("array<struct<kind:string,k:int,gap:int,width:int,value:string>>")) for kind in PATTERNS])
    rows = texts.select("key", "owner", "repo", F.explode(found).alias("x")).select("key", "owner", "repo", "x.*")
    running = Window.partitionBy("key", "kind").orderBy("k")
    end = F.sum(F.col("gap") + F.col("width")).over(running)
    return (rows.dropDuplicates(["key", "kind", "k"]).withColumn("end", end.cast("long"))
            .withColumn("start", F.col("end") - F.col("width")).where(F.length("value") >= least[F.col("kind")])
            .select("key", "owner", "repo", "kind", "start", "end", "value"))


def find_credentials(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repo_col: str | None = None,
) -> DataFrame:
    """Credentials per document, told apart by how widely each one is copied.

    Returns (doc, spans) for every input row; ``spans`` is an array of (start,
    rank, kind, end, value_hash, owners, repos, live) in text order.  Equal
    credentials are counted over the whole corpus by distinct owners and
    repositories (a document is its own repository unless ``repo_col`` names
    one): an example from a manual stands under many owners, while one that a
    single owner holds looks live.  Only a hash of the value leaves the scan.
    A null text counts as empty; null owners count as one owner.
    """
    key = F.xxhash64(docs[id_col], docs[text_col])
    repo = docs[repo_col].cast("string") if repo_col else docs[id_col].cast("string")
    texts = docs.select(key.alias("key"), docs[owner_col].cast("string").alias("owner"), repo.alias("repo"), docs[text_col].alias("text"))
    matches = credential_matches(texts).withColumn("value_hash", F.sha2("value", 256)).drop("value")
    matches = saved(matches.withColumn("owner", F.coalesce("owner", F.lit(""))).withColumn("repo", F.coalesce("repo", F.lit(""))), "credentials")
    held = matches.select("value_hash", "owner", "repo").distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repos"))
    held = held.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    rank = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "kind", "end", "value_hash", "owners", "repos", (F.col("owners") == 1).alias("live"))
    spans = matches.join(held, "value_hash").groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    joined = docs.select(docs[id_col].alias("doc"), key.alias("key")).join(spans, "key", "left")
    return joined.select("doc", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
