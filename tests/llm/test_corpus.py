"""Corpus operators against brute force, on small documents made up for the tests."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velolake.llm import cleaning, language, packing, pieces, quality_model, quality_rules, repeated_bytes, token_files, vector_search, word_bpe
from velolake.llm.near_duplicates import near_duplicate_groups
from velolake.llm.repeated_bytes import remove_repeated_bytes
from velolake.llm.repeated_words import remove_repeated_words
from velolake.llm.texts import Texts, covered

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, block string, score string, n_chars long"


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as f:
        return f.read()


def texts():
    """Documents with shared passages, near copies, and odd ones: null, empty, one word, white space, one long word."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = prose(30), prose(120)
    out = [prose(40) + " " + shared + "\n" + prose(rng.randint(1, 40)) for _ in range(12)]
    out += [base, base, base.replace(base.split()[60], "other", 1), base + " end"]
    return out + [None, "", "one", "one", " \n\t ", "x" * 5000, "a  b  c <|endoftext|> d's", "aaaa " * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "en", "b", "s", 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repeated_words_match_brute_force(docs, empty):
    first, want = {}, {}
    words = {i * 3 + 1: WORD.findall(t or "") for i, t in enumerate(texts())}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    assert {i: (r.text, r.n_words, r.n_removed) for i, r in by_id(remove_repeated_words(docs)).items()} == want
    assert remove_repeated_words(empty).isEmpty()


@pytest.mark.parametrize("length", [30, 50, 100, 260])
def test_repeated_bytes_match_brute_force(docs, empty, length):
    first, want = {}, {}
    for i, t in ((i * 3 + 1, (t or "").encode()) for i, t in enumerate(texts())):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if first.setdefault(t[k : k + length], i) < i:
                gone[k : k + length] = b"\1" * length
        want[i] = (bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), len(re.findall(b"\1+", gone)))
    assert {i: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for i, r in by_id(remove_repeated_bytes(docs, length)).items()} == want
    assert remove_repeated_bytes(empty, length).isEmpty()


def test_a_passage_amid_different_text_is_not_sorted_in_one_shard(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=90))
    rows = [(i, "".join(rng.choices("abcdefgh ", k=60)) + passage + "".join(rng.choices("abcdefgh ", k=60))) for i in range(5000)]
    rows += [(5000 + i, "x" + t[10:]) for i, t in rows[:300]]
    find = repeated_bytes.copies_of_earlier

    def find_in_small_shards(text, counts, owner, length):
        assert len(counts) < 2500
        return find(text, counts, owner, length)

    monkeypatch.setattr(repeated_bytes, "copies_of_earlier", find_in_small_shards)
    found = {r.doc_id: r.kept.decode() for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first, want = {}, {}
    for i, t in rows:
        gone = {j for k in range(len(t) - 49) if first.setdefault(t[k : k + 50], i) < i for j in range(k, k + 50)}
        want[i] = "".join(c for j, c in enumerate(t) if j not in gone)
    assert found == want


def test_segments_of_one_part_are_told_apart_by_all_bits(monkeypatch):
    texts = [c * 60 + "a passage that all of the texts have" + c * 60 for c in "bcdefg"]
    block = pa.table({"doc_id": range(6), "text": texts, "block": [0] * 6})
    segments = repeated_bytes._Segments(block, 50)
    every = np.arange(len(segments.parts))
    monkeypatch.setattr(segments, "contents", lambda which: which.astype(np.uint64))
    assert len(set(segments.parts.tolist())) < len(every) == len(repeated_bytes._Strings(segments, every, 4).first)


def test_rows_without_or_with_one_id_take_nothing_from_each_other(spark):
    text = " ".join(map(str, range(100)))
    rows = spark.createDataFrame([(5, text), (5, text), (None, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(rows).collect()) == [(0, 100), (0, 100), (5, 0), (5, 0)]
    assert near_duplicate_groups(rows).count() == 4


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for i, t in enumerate(texts()):
        w = WORD.findall(t or "")
        sets[i * 3 + 1] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: [j for j, b in sets.items() if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in sets.items()}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
    assert {i: (r.class_id, r.n_links) for i, r in by_id(near_duplicate_groups(docs)).items()} == {i: (group[i], len(links[i])) for i in sets}
    assert near_duplicate_groups(empty).isEmpty()


def test_word_bpe_round_trip(docs, empty):
    content = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    found = by_id(word_bpe.decode_ids(word_bpe.encode_texts(docs, content), content))
    for i, t in enumerate(texts()):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert (found[i * 3 + 1].token_ids, found[i * 3 + 1].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert word_bpe.encode_texts(empty, content).isEmpty()


def test_token_files_and_packing_keep_every_token(spark, docs, empty, tmp_path):
    content = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    ids = {i * 3 + 1: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}
    token_files.write_token_files(docs, str(tmp_path / "files"), content, end_id=2)
    start = 0
    read = by_id(token_files.read_token_files(spark, str(tmp_path / "files")))
    for i, want in ids.items():
        assert (read[i].start, np.frombuffer(read[i].token_ids, "<u4").tolist()) == (start, [*want, 2])
        start += len(want) + 1

    packing.cut_documents(docs, content, end_id=1, sequence=256).write.parquet(str(tmp_path / "pieces"))
    pieces = packing.place_pieces(spark.read.parquet(str(tmp_path / "pieces"))).toPandas()
    for i, of in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(of.token_ids), "<u4").tolist() == [*ids[i], 1]
    for _, of in pieces.sort_values("offset").groupby("sequence_id"):
        assert of.offset.tolist() == (of.length.cumsum() - of.length).tolist() and of.length.sum() <= 256

    token_files.write_token_files(empty, str(tmp_path / "none"), content, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
    packing.cut_documents(empty, content, end_id=1).write.parquet(str(tmp_path / "no-pieces"))
    assert packing.place_pieces(spark.read.parquet(str(tmp_path / "no-pieces"))).isEmpty()


def test_wavelet_matrix_answers_from_its_bytes():
    ids = np.random.default_rng(1).integers(0, 300, 3000)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.of(ids).to_bytes())
    assert (matrix.ids() == ids).all()
    for at in range(0, 3000, 97):
        token = int(ids[at])
        before = int((ids[:at] == token).sum())
        assert (matrix.access(at), matrix.rank(token, at), matrix.select(token, before)) == (token, before, at)
    assert matrix.select(7, 5000) is None and matrix.rank(4000, 3000) == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.integers(-3, 4, 6) / 4] for i in range(120)}
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(4)
    found = vector_search.top_inner_products(table.where("vec_id % 10 = 0"), table)
    want = []
    for q in range(0, 120, 10):
        score = {i: sum(int(np.floor(256 * a)) * int(np.floor(256 * b)) for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        want += [(q, rank + 1, i, score[i]) for rank, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:5])]
    assert sorted(map(tuple, found.collect())) == want
    assert vector_search.top_inner_products(table.limit(0), table).isEmpty()


def test_quality_rules_keep_prose_only(docs, empty):
    found = by_id(quality_rules.judge_quality(docs))
    assert all(found[i * 3 + 1].kept for i in range(16))
    assert not any(found[i * 3 + 1].kept for i in range(16, 24))
    assert found[23 * 3 + 1].n_repeat_words == 300 and found[16 * 3 + 1].n_words == 0
    assert quality_rules.keep_good(docs).count() == 16 and quality_rules.judge_quality(empty).isEmpty()


def test_a_short_line_may_come_again():
    long = [f"A line of prose with number {i} that says something of its own" for i in range(3)]
    texts = ["\n".join(["Read on", long[0], "Read on"]), "\n".join([long[0], "Read on", long[0]]), "\n".join(long), None]
    assert quality_rules.repeated_lines(quality_model.Texts(pa.array(texts))).tolist() == [False, True, False, False]


def test_models_learn_and_score_every_row(docs):
    good, bad = [f"good plain words {i}" for i in range(60)], [f"bad $$ spam {i}" for i in range(60)]
    weights = quality_model.fit(good + bad, np.array([1] * 60 + [0] * 60))
    scored = quality_model.score(docs, weights)
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    text, cell, value = quality_model.features(quality_model.Texts(pa.array(["good plain words", "bad $$ spam"])))
    assert np.diff(np.bincount(text, weights[cell] * value))[0] < 0

    model = language.fit(["the cat and the dog " * 9] * 9 + ["der hund und die katze " * 9] * 9, ["en"] * 9 + ["de"] * 9, steps=60)
    rows = docs.limit(2).withColumn("text", F.lit("und die katze der hund"))
    assert {r.lang_pred for r in language.identify(rows, model).collect()} == {"de"}
    assert {r.lang_pred for r in language.identify(docs.withColumn("text", F.lit("12 ?")), model).collect()} == {"und"}


def test_cleaning_steps_keep_columns_with_clashing_names(docs):
    cut = cleaning.cut_repeated_text(docs)
    assert cut.columns == docs.columns and cut.where("block != 'b' OR score != 's' OR n_chars != length(text)").isEmpty()
    kept = cleaning.keep_first_of_groups(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4


def test_full_memory_keeps_pieces_that_came_again(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 0)
    asked = []

    def lengths(new):
        asked.append(new)
        return [[len(p)] for p in new]

    encoder = pieces.PieceEncoder(lengths)
    found = [encoder.encode(Texts(pa.array([text])))[0].tolist() for text in ("one three", "one seven", "one eleven")]
    assert found == [[3, 6], [3, 6], [3, 7]]
    assert asked == [["one", " three"], [" seven"], [" eleven"]]


def test_covered_units_take_few_bytes_each():
    tracemalloc.start()
    try:
        found = covered(np.array([5, 20, 999_990]), 50, 1_000_000)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.flatnonzero(found).tolist() == [*range(5, 70), *range(999_990, 1_000_000)]
    assert most < 4_000_000
