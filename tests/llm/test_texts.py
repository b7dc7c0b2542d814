"""Text operators against plain versions of the same rules, on small rows made up for the tests."""

import os
import random
import time
import re
import struct

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchframe.llm import bpe, language, line_dedup, mixing, near_duplicates, personal_data, secrets, token_counts

PIECES = ["a", "b", "the", "ing", " ", "  ", "\n", "é", "ß", "-", "=", "aaaa", "1", "23", "'s", "!!", "\t", "語", "🙂", "er", "th", "AB", "▁"]


def made_up(count, pieces, length, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(pieces, k=draw.randint(1, length))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def frame(spark, texts, **columns):
    rows = [(i, t, *[c[i] for c in columns.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {c} string" for c in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def test_byte_pairs_equal_the_public_encoder_and_decode_back(spark, vocabularies):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(vocabularies, "byte_bpe_50k.tiktoken"))
    codec = bpe.BytePairCodec(ranks)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [*made_up(3000, PIECES, 25), "a" * 5000 + " " * 5000, "", None]
    rows = bpe.encode_texts(frame(spark, texts), ranks)
    decoded = {r.doc_id: bytes(r.decoded) for r in bpe.decode_ids(rows, ranks).collect()}
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        ids = public.encode_ordinary(text)
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids) and row.n_tokens == len(ids)
        assert decoded[row.doc_id] == text.encode()


def test_token_counts_equal_the_public_unigram_model(spark, vocabularies):
    from tokenizers import Tokenizer, models

    pieces = token_counts.read_pieces(os.path.join(vocabularies, "piece_bpe_32k.model"))
    spare = [("<unk>", 0.0), *[(f"<0x{i:02X}>", -1e9) for i in range(256)]]
    public = Tokenizer(models.Unigram([*spare, *pieces], 0, True))
    texts = [*made_up(2000, PIECES, 15), "", None]
    for row in token_counts.count_tokens(frame(spark, texts), pieces).collect():
        text = texts[row.doc_id]
        assert row.n_tokens == (len(public.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_personal_data_equals_plain_patterns(spark):
    # Addresses, numbers and cards are made up for the test.
    pieces = ["@", "a", "b.c", "-", "_", "+", ".", "1", "12", "255", "300", " ", "(", "é", "4111 1111 1111 1111", "+1 (234) 555-1234", "x@y.com", "1.2.3.4", "²"]
    texts = [*made_up(5000, pieces, 14), "", None]

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for row in personal_data.find_personal_data(frame(spark, texts)).collect():
        expected = [(m.start(), k, m.end()) for k, p in plain.items() for m in re.finditer(p, texts[row.doc_id] or "") if holds(k, m[0])]
        assert sorted((s.start, s.kind, s.end) for s in row.spans if s.kind in plain) == sorted(expected)


def test_personal_data_finds_accounts_and_user_addresses():
    # A made-up user and a published example IBAN.
    text = "IBAN: DE89 3704 0044 0532 0130 00, https://jane:pw@host.org/x"
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.find_spans(text)][:2] == [
        ("account", "DE89 3704 0044 0532 0130 00"), ("address", "https://jane:pw@host.org")]
    assert personal_data.find_spans("IBAN: DE88 3704 0044 0532 0130 00") == []


def test_personal_data_finds_announced_numbers_in_common_forms():
    # A published example IBAN and made-up numbers.
    text = "İ IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFFXXX, Customer ID: 12345678, Tax ID 98-7654321, iBAN GB82 WEST 1234 5698 7654 32"
    assert [text[s:e] for s, k, e in personal_data.find_spans(text) if personal_data.KINDS[k] == "account"] == [
        "DE89 3704 0044 0532 0130 00", "12345678", "98-7654321", "GB82 WEST 1234 5698 7654 32"]


def test_credentials_equal_plain_patterns_and_know_their_owners(spark):
    # All credentials are made up for the test.
    pieces = ["token", "=", ":", " ", "password", "ab12cd", "0123456789abcdef01234567", "AKIA", "ABCDEFGHIJKLMNOP", "\n", "é", "'", "API_KEY", "x"]
    texts = [*made_up(3000, pieces, 12), "", None, "token=same-for-all", "token=same-for-all"]
    docs = frame(spark, texts, source=[f"s{i % 3}" if i % 7 else None for i in range(len(texts))])
    plain = {k: (re.compile(p if k != "assign" else p.replace("(?i)", ""), re.I if k == "assign" else 0), g, n) for k, (p, g, n) in secrets.PATTERNS.items()}
    rows = {r.doc: r.spans for r in secrets.find_credentials(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = [(m.start(), k, m.end()) for k, (p, g, n) in plain.items() for m in p.finditer(text or "") if len(m[g]) >= n]
        assert sorted((s.start, s.kind, s.end) for s in rows[i]) == sorted(expected), text
    assert [s.owners for s in rows[len(texts) - 1]] == [2] and not rows[len(texts) - 1][0].live


def test_mixing_reaches_targets_and_repeats_exactly(spark):
    sizes = {"a": 4, "b": 400, "c": 30, None: 5, "": 0}
    texts, sources = [], []
    for source, n in sizes.items():
        for i in range(200):
            texts.append(" ".join(["w"] * (n // 4 + i % 3)) if n else None)
            sources.append(source)
    docs = frame(spark, texts, source=sources, size=["clash"] * len(texts))
    rows = mixing.repeat_counts(docs).collect()
    total = {s: sum(len((t or "").split()) for t, x in zip(texts, sources) if x == s) for s in sizes}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight, target, open_sources = {s: 1 + i % 3 for i, s in enumerate(order)}, {}, list(order)
    while open_sources:
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_sources) for s in open_sources}
        over = [s for s in open_sources if share[s] > 3 * total[s]]
        target |= {s: 3 * total[s] for s in over} if over else share
        open_sources = [s for s in open_sources if s not in over] if over else []
    for s in sizes:
        of = [r for r in rows if r.row.source == s]
        assert of[0].target == pytest.approx(target[s]) and all(0 <= r.copies <= 3 for r in of)
        assert sum(r.size * r.copies for r in of) == pytest.approx(target[s], rel=0.2, abs=3)
    assert rows == mixing.repeat_counts(docs).collect()
    assert mixing.mixed(docs).columns == docs.columns


def test_mixing_comes_near_the_target_of_a_source_with_few_unequal_documents(spark):
    sizes = [(s, n) for s, many in {"a": [900, 400, 250, 160, 90, 60, 35, 20, 12, 5], "b": [30] * 40, "c": [7] * 300}.items() for n in many]
    docs = frame(spark, [" ".join(["w"] * n) for _, n in sizes], source=[s for s, _ in sizes])
    for source in "abc":
        of = [r for r in mixing.repeat_counts(docs).collect() if r.row.source == source]
        assert sum(r.size * r.copies for r in of) == pytest.approx(of[0].target, rel=0.05)


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    base = [draw.choices(words, k=200) for _ in range(30)]
    texts = [" ".join(b) for b in base]
    texts += [" ".join(b[:-3] + ["new", "end", str(i)]) for i, b in enumerate(base[:20])]
    texts += [" ".join(b[:100] + draw.choices(words, k=100)) for b in base[20:]]
    texts += [texts[0]] * 5 + ["", "", None, None, "one two", "one two"]
    found = {r.doc: r["class"] for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert [found[30 + i] for i in range(20)] == list(range(20))
    assert [found[i] for i in range(50, 60)] == list(range(50, 60)) and {found[i] for i in range(60, 65)} == {0}
    assert [found[i] for i in range(65, 71)] == [65, 65, 67, 68, 69, 69]


def test_a_text_and_its_repetition_share_a_class(spark):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(150)) for _ in range(20)]
    texts += [" ".join([t] * 10) for t in texts]
    found = {r.doc: r["class"] for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert [found[20 + i] for i in range(20)] == list(range(20))


def test_repeated_lines_stay_once(spark):
    long = "The quick brown fox jumps over the lazy dog while the farmer counts his many sheep in the yard at noon today"
    texts = [f"{long}\n\nfirst", f"{long}\n\nsecond\nfirst", long.replace("today", "todai") + "\nthird\nthird", "", None, "third"]
    docs = frame(spark, texts, places=["x"] * 6)
    rows = {r.row.doc_id: (r.text, r.lines, r.kept) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert rows == {0: (texts[0], 3, 3), 1: ("\nsecond", 4, 2), 2: ("third", 3, 1), 3: ("", 1, 1), 4: (None, 0, 0), 5: ("", 1, 0)}
    assert line_dedup.with_unique_lines(docs).columns == docs.columns


def test_small_groups_of_lines_are_found_beside_a_large_one(spark):
    # Made-up lines: many copies of one line with small edits, and pairs cut from one template.
    draw = random.Random(3)

    def word():
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    common, template = [word() for _ in range(40)], [word() for _ in range(50)]
    lines = [" ".join([*common, f"{i:04d}"]) for i in range(3000)]
    for _ in range(60):
        own = " ".join([*template, *[word() for _ in range(8)]])
        lines += [f"{own} one", f"{own} two"]
    kept = line_dedup.drop_repeated_lines(frame(spark, lines)).where("kept > 0").select("row.doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [0, *range(3000, 3120, 2)]


def test_lines_without_spaces_link_after_an_insertion(spark):
    # Made-up lines of random signs, each followed by a copy with one sign more.
    draw = random.Random(4)
    lines = []
    for _ in range(50):
        line = "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(120))
        at = draw.randrange(120)
        lines += [line, f"{line[:at]}+{line[at:]}"]
    assert 50 <= line_dedup.drop_repeated_lines(frame(spark, lines)).where("kept > 0").count() <= 52


def test_lines_of_ordinary_length_link_after_one_changed_letter(spark):
    # Made-up lines of 60 letters and spaces, each followed by a copy with a wrong letter in the middle.
    draw = random.Random(6)
    lines = []
    for _ in range(50):
        line = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(10)) + "."
        lines += [line, f"{line[:30]}#{line[31:]}"]
    assert 50 <= line_dedup.drop_repeated_lines(frame(spark, lines)).where("kept > 0").count() <= 53


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    filters = language.learn_languages(docs.where(~held))
    rows = language.identify_languages(docs.where(held).select("lang", "text"), filters).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows) and all(0 <= r.score <= 1 for r in rows)
    odd = language.identify_languages(frame(spark, [None, "", "12 !?", "ж"]), filters).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]


def test_only_letterless_and_unwanted_texts_leave_the_corpus(spark):
    english, german = "the cat sat with the other cats on the mat", "die Katze sitzt mit den anderen Katzen auf der Matte"
    texts = [english, german, "x", "ж", "12 !?", "", None]
    unlabelled = frame(spark, texts, lang=[None] * 7)
    labelled = frame(spark, texts, lang=["en", "de", *[None] * 5])

    def kept(docs, **options):
        return sorted(r.doc_id for r in corpus_pipeline.drop_unwanted_languages(spark, docs, "", **options).collect())

    assert kept(unlabelled) == kept(labelled) == [0, 1, 2, 3]
    assert kept(labelled, unwanted={"de"}) == [0, 2, 3]


def test_the_corpus_is_labelled_with_the_language_of_its_texts(spark):
    # Made-up sentences; one English text is delivered as German, one without a language.
    english, german = "the weather was fine and they walked to the harbour", "das Wetter war gut und wir gingen zum Hafen"
    docs = frame(spark, [english] * 6 + [german] * 15 + [english, "漢字"], lang=["en"] * 4 + ["de", None] + ["de"] * 15 + ["en", "ja"])
    found = corpus_pipeline.drop_unwanted_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert [r.lang for r in found.orderBy("doc_id").collect()] == ["en"] * 6 + ["de"] * 15 + ["en", "ja"]


def test_texts_reach_python_workers_in_small_parts(spark):
    texts = ["some words " * 200] * 1500
    assert max(len(hashes) for hashes, _ in language.gram_hashes(texts)) <= 1 << 17
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        docs = frame(spark, texts, lang=["en"] * len(texts)).coalesce(1)
        kept = corpus_pipeline.drop_unwanted_languages(spark, docs, "")
        sizes = kept.mapInArrow(lambda batches: (b.slice(0, 1).select(["doc_id"]).set_column(0, "n", [b.num_rows]) for b in batches), "n long").collect()
        assert kept.columns == docs.columns and sum(r.n for r in sizes) == len(texts) and max(r.n for r in sizes) <= 500
    finally:
        spark.conf.set(name, before)


def test_empty_tables(spark, vocabularies):
    none = frame(spark, [], source=[], lang=[])
    assert mixing.mixed(none).count() == near_duplicates.near_duplicate_classes(none).count() == 0
    assert secrets.find_credentials(none).count() == line_dedup.with_unique_lines(none).count() == 0
    filters = language.learn_languages(none)
    assert language.identify_languages(frame(spark, ["text"]), filters).first().lang_pred == "und"


def test_token_counts_take_time_in_proportion_to_a_text(vocabularies):
    counter = token_counts.UnigramCounter((("▁", -1.0), ("a", -2.0)))
    seconds = []
    for size in (200_000, 800_000):
        start = time.process_time()
        assert counter.count("漢" * size) == 3 * size + 1
        seconds.append(time.process_time() - start)
    assert seconds[1] < 12 * seconds[0]
