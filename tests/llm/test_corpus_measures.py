"""Whitening, tokenizer alignment and quality rules against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchframe.llm import alignment, jobs
from pitchframe.llm.quality_rules import host_verdicts, judge_documents
from pitchframe.llm.whitening import whiten_vectors


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.Vocabularies.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


@pytest.fixture()
def table_folder(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def whole(vectors):
    return np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark, table_folder):
    draw = np.random.default_rng(5)
    made = (draw.normal(size=(400, 40)) * np.linspace(0.5, 6, 40)).tolist()
    odd = [(1000, None), (1001, [float("inf")] * 40), (1002, [None] * 40)]
    folder = table_folder("embeddings", [*enumerate(made), *odd], "vec_id long, embedding array<double>")
    found = jobs.whitened_components(spark, folder).toPandas()
    assert found.shape[0] == 400 * 32 and set(found["n"]) == {400} and found["identity_error"].iloc[0] < 1e-9
    x = whole(made)
    values, columns = np.linalg.eigh(np.cov(x.T, bias=True))
    values, columns = values[::-1][:32], columns[:, ::-1][:, :32]
    expected = (x - x.mean(0)) @ columns / np.sqrt(values)
    z = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(z * np.sign((z * expected).sum(0)) - expected).max() < 1e-7
    share = found[found["vec_id"] == 0].sort_values("component")["explained"]
    assert np.allclose(share, values / np.trace(np.cov(x.T, bias=True)), rtol=1e-9)
    exact = ((400 * x - x.sum(0)) ** 2).sum(1)
    assert found.groupby("vec_id")["deviation"].first().tolist() == exact.tolist()


def test_whitening_of_flat_equal_and_missing_vectors(spark):
    draw = np.random.default_rng(6)
    plane = draw.normal(size=(50, 2))
    flat = [(i, [float(a), float(b), float(a), 7.0]) for i, (a, b) in enumerate(plane)]
    done = whiten_vectors(spark.createDataFrame(flat, "vec_id long, embedding array<double>"))
    rows = done.collect()
    assert {len(r.whitened) for r in rows} == {2} and rows[0].identity_error < 1e-9 and abs(sum(rows[0].explained) - 1) < 1e-9
    cross = [(i, [float(s if k == i // 2 else 0) for k in range(3)]) for i, s in enumerate([1, -1] * 3)]
    assert {len(r.whitened) for r in whiten_vectors(spark.createDataFrame(cross, "vec_id long, embedding array<double>")).collect()} == {3}
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<double>")
    assert [(r.id, r.deviation, r.whitened) for r in whiten_vectors(same).collect()] == [(1, 0, []), (1, 0, [])]
    assert whiten_vectors(same.limit(0)).count() == 0
    lengths = spark.createDataFrame([(i, [float(i * k) for k in range(2 + i % 2)]) for i in range(8)], "vec_id long, embedding array<double>")
    assert {(r.id % 2, r.rows, len(r.whitened)) for r in whiten_vectors(lengths).collect()} == {(0, 4, 1), (1, 4, 1)}


def plain_alignment(aligner, public, text):
    """Groups of one text, cut wherever both tokenizers have an end."""
    a = public.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    spelt = [b"".join(aligner.a_bytes[i] for i in a), b"".join(aligner.b_bytes[i] for i in b)]
    if not text or spelt != [b" " + text.encode()] * 2:
        return [], [], []
    ends = [np.cumsum([len(aligner.a_bytes[i]) for i in a]).tolist(), np.cumsum([len(aligner.b_bytes[i]) for i in b]).tolist()]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [ends[0].index(end) + 1, ends[1].index(end) + 1]
        groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    return a, b, groups


def test_alignment_equals_a_plain_version(spark, files, table_folder, monkeypatch):
    draw = random.Random(3)
    pieces = ["the ", "misaligned ", "tokens ", "naïve ", "東京", " \n", "  ", "x=1;", "🙂 ", "<|endoftext|>", "</s> ", "ungewöhnlich ", "'ll ", "\t", "12345 ", "\x00", "Ａ"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "a", "a", "▁ literal", "word " * 300 + "end", "unbroken" * 200, "gap" + " " * 6000 + "\n" * 6000 + "x"]
    folder = table_folder("documents", [(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    aligner, public = alignment.Aligner(files), Tokenizer.from_str(files.a)
    public.encode_special_tokens = True
    plain = [plain_alignment(aligner, public, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for *_, groups in plain for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for r in jobs.aligned_tokenizers(spark, folder).collect():
        a, b, groups = plain[r.doc_id]
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(groups)), texts[r.doc_id]
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    # Texts cut into small parts give the same rows as whole ones.
    at_once = aligner.rows(texts)
    monkeypatch.setattr(alignment, "PART", 40)
    assert str(aligner.rows(texts)) == str(at_once)


def test_alignment_passes_other_columns_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "one two", 5), (1, "one two", 5)], "doc_id long, text string, n_a int")
    assert [(r.row.n_a, r.n_a) for r in alignment.compare_tokenizers(docs, files).collect()] == [(5, 2), (5, 2)]
    assert alignment.compare_tokenizers(docs.limit(0), files).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_quality_measures_equal_a_plain_version(spark, table_folder):
    draw = random.Random(4)
    texts = ["".join(w + draw.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\x0b"]) for w in draw.choices("a b c dd é 🙂 # <x>    z".split(" "), k=draw.randrange(0, 80))) for _ in range(150)]
    texts += [None, "", "\n\n", "one two three four five " * 2000, " ".join(map(str, range(20000))), "same line\nsame line\n same line"]
    texts += ["x y z v w x y z v w", "x x x x x x", "x x x x x"]
    folder = table_folder("documents", [(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: tuple(r)[1:7] for r in jobs.quality_verdicts(spark, folder).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_hosts_are_judged_by_all_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(1, good, "fine")] * 60 + [(2, "too short", "fine")] * 3
    rows += [(3, "too short", "junk")] * 70 + [(4, good, "junk")] * 5 + [(5, good, None)] * 20 + [(6, "too short", "new"), (7, good, "new")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, kept string")
    judged = judge_documents(docs)
    kept = {(r.doc, r.kept) for r in judged.collect()}
    assert kept == {(1, True), (2, False), (3, False), (4, False), (5, True), (6, False), (7, True)} and judged.count() == len(rows)
    assert judge_documents(docs.limit(0)).count() == 0


def test_small_hosts_are_drawn_to_the_mean(spark):
    rows = [("a", i < 20) for i in range(200)] + [("b", i < 120) for i in range(200)] + [("c", True)] + [("d", i < 60) for i in range(200)]
    rates = {r.host: r.rate for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert abs(rates["a"] - 0.1) < 0.02 and abs(rates["b"] - 0.6) < 0.02 and 0.35 < rates["c"] < 0.75
    equal = spark.createDataFrame([(h, i < 10) for h in "xyz" for i in range(100)], "host string, failed boolean")
    assert [round(r.rate, 9) for r in host_verdicts(equal).collect()] == [0.1] * 3
    assert host_verdicts(equal.where(F.lit(False))).count() == 0
