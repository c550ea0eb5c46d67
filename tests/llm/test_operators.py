"""The corpus operators against plain versions of themselves, over odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tempfile
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.llm import language_id, near_duplicates
from admitflow.llm.language_id import fit_language_model, identify_languages
from admitflow.llm.near_duplicates import near_duplicate_groups
from admitflow.llm.nearest import file_under_parts, fit_partitions, nearest_neighbours, parts_to_search
from admitflow.llm.packing import pack_documents
from admitflow.llm.quality import clean_documents
from admitflow.llm.secrets import FEATURES, redact_secrets, scan_secrets, train_forest
from admitflow.llm.token_files import read_token_files, with_checksums, write_token_files
from admitflow.llm.token_ids import tokenizer_json
from admitflow.llm.toxicity import CharacterModel, fit_toxicity_model, restored_word, score_toxicity
from admitflow.llm.warc import derive_records, http_responses, read_warc, write_warc
from admitflow.llm.word_bpe import WordBpe, encode_and_decode
from tests.conftest import data_root

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeilmnorstu", k=RANDOM.randint(2, 9))) for _ in range(400)]
ODD = [None, "", " ", "\n\n", "a", "a  b\n c", "don't 12345 é ﬁ 日本語 😀", "x<|endoftext|> Y", "ΑΣ İ \x1c \x85z", "ab" * 3000, "word " * 9000]


def prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, repeated rows, and columns whose names the operators use themselves."""
    ensure_checkpoint_dir(spark)
    texts = [*ODD, *(prose(RANDOM.randint(1, 900)) for _ in range(60))]
    rows = [(k, t, "en", 7, 8) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, lang string, n long, kept int")


def library_ids(file_name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json(file_name)).encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(documents):
    pieces = pack_documents(documents, tokenizer_json("byte_bpe_50k.json"), window=256).toPandas()
    assert pieces[pieces.doc_id == 20].length.sum() == 2 * pieces[pieces.doc_id == 20].doc_tokens.iloc[0]  # a repeated row
    for row in documents.where("doc_id <> 20").collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*library_ids("byte_bpe_50k.json", row.text), 0] and (own.doc_tokens == len(ids)).all()
    windows = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (windows.length.cumsum() - pieces.length == pieces.offset).all()
    assert windows.length.sum().max() == 256 and (windows.length.sum() < 256).sum() <= documents.rdd.getNumPartitions()
    assert pack_documents(documents.where("false"), tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_token_files_round_trip_in_document_order(spark, documents):
    path = f"{tempfile.mkdtemp()}/tokens"
    write_token_files(documents, tokenizer_json("byte_bpe_50k.json"), path)
    texts = {r.doc_id: r.text for r in documents.collect()}
    start = 0
    for row in with_checksums(read_token_files(spark, path)).orderBy("doc_id", "start").collect():
        ids = np.array([*library_ids("byte_bpe_50k.json", texts[row.doc_id]), 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_word_encoder_agrees_with_the_library(documents):
    from tokenizers import Tokenizer

    content = tokenizer_json("word_bpe_49k.json")
    library, own = Tokenizer.from_str(content), WordBpe(content)
    for text in [*ODD, prose(400), "".join(RANDOM.choices("aab<>/w ", k=2000))]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text) == (" ".join(map(str, ids)), len(ids), library.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(documents, content).count() == documents.count()


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("cell", [near_duplicates.CELL, 8])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, cell):
    """With cells of 8 documents, clusters are merged around pivots first."""
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    ensure_checkpoint_dir(spark)
    texts = [*ODD, "A B", "a b", "b a"]
    for size in (8, 40, 300):
        for k in range(6):
            base = prose(size).split()
            texts.append(" ".join(base))
            for changes in (0, 1, 1, 2, size // 40, size // 15) * (1 if k else 8):
                copy = list(base)
                for _ in range(changes):
                    copy[RANDOM.randrange(size)] = RANDOM.choice(WORDS)
                texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for width, percent in ((3, 85), (5, 80)):
        sets = [shingles(t, width) for t in texts]
        root = list(range(len(texts)))
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = [low if x == high else x for x in root]
        found = near_duplicate_groups(docs, width, percent).collect()
        assert {tuple(r) for r in found} == {(k, len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "aeioumnl", "bb": "krtzsgoe", "cc": "жщыаеио"}
    text = lambda lang, n: " ".join("".join(RANDOM.choices(letters[lang], k=5)) for _ in range(n))
    train = spark.createDataFrame([(k, text(x, 200), x) for k, x in enumerate([*letters] * 20)] + [(99, None, "aa"), (98, "q", None)], "doc_id long, text string, lang string")
    model = fit_language_model(train)
    test = [(k, text(x, 12), x) for k, x in enumerate([*letters] * 10)]
    docs = spark.createDataFrame([*test, (90, None, "aa"), (91, "12 !?", "aa"), (92, "", "aa")], train.schema)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[k].lang_pred == lang and 0 <= found[k].score <= 1 for k, _, lang in test)
    assert [found[k].lang_pred for k in (90, 91, 92)] == ["und"] * 3
    assert identify_languages(docs, fit_language_model(train.where("false"))).where("lang_pred = 'und'").count() == docs.count()


def plain_code_length(samples: dict[str, list[str]], lang: str, text: str) -> float:
    """Bits for ``text``, from counts in dictionaries, byte by byte."""
    follows, seen = {}, {}
    for name, texts in samples.items():
        for raw in (b"   " + t.lower().encode() for t in texts):
            for at in range(3, len(raw)):
                seen[raw[at - 3 : at]] = seen.get(raw[at - 3 : at], 0) + 1
                for order in range(4):
                    after = follows.setdefault((name, raw[at - order : at]), {})
                    after[raw[at]] = after.get(raw[at], 0) + 1
    bits, raw = 0.0, b"   " + text.lower().encode()
    for at in range(3, len(raw)):
        for order in (3, 2, 1, 0, None):
            if order is None:
                bits += 8
                break
            context = raw[at - order : at]
            after = follows.get((lang, context), {})
            if not after or order == 3 and seen[context] < language_id.LEAST_SEEN:
                continue
            total = sum(after.values()) + len(after)
            if raw[at] in after:
                bits -= np.log2(after[raw[at]] / total)
                break
            bits -= np.log2(len(after) / total)
    return bits


@pytest.mark.parametrize("block", [language_id.BLOCK, 100])
def test_code_lengths_equal_a_plain_version(spark, monkeypatch, block):
    """Every byte value counts by itself, in one block or in many."""
    monkeypatch.setattr(language_id, "BLOCK", block)
    samples = {"aa": [prose(200), "Ünï ½ λόγος " * 9], "bb": [prose(90), "жук и слон 日本語 " * 12], "cc": ["".join(map(chr, range(1, 1200)))]}
    rows = [(k, t, lang) for k, (lang, t) in enumerate((x, t) for x, texts in samples.items() for t in texts)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["a", prose(60), "", "жук日本 λό ÿ\x00 Q", "".join(map(chr, range(300, 900)))]
    found = language_id.code_lengths(model, [t.lower().encode() for t in texts])
    assert np.allclose(found, [[plain_code_length(samples, lang, t) for lang in model.languages] for t in texts])


def test_nearest_neighbours_reach_nine_tenths_and_break_ties_by_id(spark):
    ensure_checkpoint_dir(spark)
    points = np.random.default_rng(3).normal(size=(3000, 16)).astype(np.float32)
    points[500:600] = points[500]
    rows = [(k, x.tolist()) for k, x in enumerate(points)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (5080, [None] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, parts=12).toPandas()
    exact, hits = points.astype(float), 0
    for query, own in found.groupby("query_id"):
        score = (exact * exact[query]).sum(1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(own.vec_id))
        assert own.sort_values("rank").vec_id.tolist() == own.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist()
    assert found.query_id.nunique() == 150 and len(found) == 3000 and hits >= 0.9 * 3000
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def recall(vectors: np.ndarray, ids: np.ndarray, found) -> float:
    """Share of the 20 truly nearest vectors among those found."""
    hits = 0
    for query, own in found.groupby("query_id"):
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -score))[:20]]) & set(own.vec_id))
    return hits / len(found)


def test_recall_on_the_given_vectors(spark):
    ensure_checkpoint_dir(spark)
    table = spark.read.parquet(str(data_root() / "sf0.1" / "embeddings.parquet"))
    rows = table.where("embedding IS NOT NULL").toPandas()
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    assert found.query_id.nunique() == (rows.vec_id % 20 == 0).sum()
    assert recall(np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy(), found) >= 0.9


def test_parts_grow_with_clustered_vectors(spark):
    """Ten times the rows cost far less than a hundred times the comparisons, with recall kept."""
    ensure_checkpoint_dir(spark)
    draw, compared = np.random.default_rng(4), []
    for clusters in (40, 400):
        centres = draw.normal(size=(clusters, 16))
        vectors = (np.repeat(centres, 60, 0) + 0.1 * draw.normal(size=(60 * clusters, 16))).astype(np.float32)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        table = spark.createDataFrame([(k, x.tolist(), k % 20 == 0) for k, x in enumerate(vectors)], "vec_id long, embedding array<float>, is_query boolean")
        tree, filed, sizes = file_under_parts(table, parts=12, part_rows=400)
        queries = parts_to_search(filed.where("is_query").selectExpr("vec_id AS query_id", "embedding"), tree, sizes, 20, 0.95)
        compared.append(sum(sizes[p] for r in queries.collect() for p in r.parts))
        found = nearest_neighbours(table, F.col("is_query"), parts=12, part_rows=400).toPandas()
        assert sum(sizes.values()) == len(vectors) and recall(vectors.astype(float), np.arange(len(vectors)), found) >= 0.9
    assert compared[1] < 40 * compared[0]


def test_long_queries_look_into_the_same_parts():
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    model = fit_partitions(vectors, 4)
    assert model.weights.shape[1] == 4 and np.allclose(model.odds(50 * vectors), model.odds(vectors))


def test_quality_measures_equal_plain_counts(spark, documents):
    more = ["Home | News | About\n" * 30, f"{prose(60)}\nHome\nHome\nAll rights reserved.", "one two three four " * 40, "BUY NOW!! " * 30]
    docs = documents.unionByName(spark.createDataFrame([(1000 + k, t, "", 0, 0) for k, t in enumerate(more)], documents.schema))
    for r in clean_documents(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = {x: runs.count(x) for x in set(runs)} if len(runs) < 3000 else dict.fromkeys(runs, 2)
        inside = {k + j for k, x in enumerate(runs) if count[x] > 1 for j in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside)), r.doc_id
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
        if r.doc_id >= 1000:
            assert r.kept == (r.doc_id == 1001) and (not r.kept or r.clean_text == more[1].split("\n")[0])
        elif not r.base_failed:
            assert r.kept


def test_secrets_are_found_and_redacted(spark):
    """All credentials here are made up."""
    ensure_checkpoint_dir(spark)
    secret = lambda: "".join(RANDOM.choices("0123456789abcdef", k=32))
    rows = [(k, f"{prose(9)} password={secret()} {prose(5)}") for k in range(40)]
    rows += [(100 + k, f"{prose(9)} {RANDOM.randrange(10**15, 10**16)} {prose(5)}") for k in range(40)]
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    found = scan_secrets(docs).where("is_secret").collect()
    assert {r.doc_id for r in found} == set(range(40))
    texts = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert len(texts) == 82 and texts[200] is None and texts[100] == rows[40][1]
    assert all("password=[secret]" in texts[k] for k in range(40))
    assert scan_secrets(docs.where("false")).count() == 0


def test_a_secret_is_judged_by_its_most_telling_place(spark):
    """All credentials here are made up."""
    ensure_checkpoint_dir(spark)
    keys = ["".join(RANDOM.choices("0123456789abcdef", k=32)) for _ in range(40)]
    rows = [(k, f"{key} {prose(9)} token = {key} {prose(5)} the cat {key}") for k, key in enumerate(keys)]
    rows += [(100 + k, f"{prose(9)} {RANDOM.randrange(10**15, 10**16)} {prose(5)}") for k in range(40)]
    texts = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(texts[k].count("[secret]") == 3 and key not in texts[k] for k, key in enumerate(keys))


def test_whatever_is_assigned_to_a_password_is_redacted(spark):
    """All credentials here are made up."""
    ensure_checkpoint_dir(spark)
    secret = lambda: "".join(RANDOM.choices("0123456789abcdef", k=32))
    assigned = ["password=S3cr3t!pw.9", "db_password = 'tr0ub4dor'", "PASSWORD=quietharbour", 'pwd: "two words 7"', "password=ab\\E$1(x;user=sa", "api_key=k3y!9$zz", "Authorization: Bearer q7!w8-e9"]
    left = ["password=[secret]", "db_password = '[secret]'", "PASSWORD=[secret]", 'pwd: "[secret]"', "password=[secret];user=sa", "api_key=[secret]", "Authorization: Bearer [secret]"]
    rows = [(k, f"the cat {x} the end") for k, x in enumerate(assigned)]
    rows += [(50 + k, f"{prose(9)} token={secret()} {prose(5)}") for k in range(40)]
    rows += [(100 + k, f"{prose(9)} {RANDOM.randrange(10**15, 10**16)} secret: the cat {prose(5)}") for k in range(40)]
    texts = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [texts[k] for k in range(len(left))] == [f"the cat {x} the end" for x in left]
    assert all(texts[k] == text for k, text in rows if k >= 100)


def test_rare_secrets_are_learnt_among_many_harmless_findings(spark):
    findings = [(k, f"v{k}", float(k < 3), *[float(k < 3)] * len(FEATURES)) for k in range(6000)]
    table = spark.createDataFrame(findings, ["doc_id", "value", "label", *FEATURES])
    model = train_forest(table, max_findings=200)
    assert {r.doc_id for r in model.transform(table).where("prediction = 1").collect()} == {0, 1, 2}


def test_disguised_words_are_restored_and_scored(spark):
    """'gronk' and 'blarf' stand for insults."""
    letters = CharacterModel({g: 50 for w in ("gronk", "blarf") for g in (f"^^{w}$"[k : k + 3] for k in range(len(w) + 1))})
    assert [letters.restore(x) for x in ("gr0nk", "bl4rf", "grrrronk", "b1@rf")] == ["gronk", "blarf", "gronk", "blarf"]
    assert restored_word("gr" + "o" * 70 + "nk!!", letters) == "gronk" and restored_word("plain", letters) == "plain"
    assert restored_word("gr0nk" * 24, letters)[:4] == "gron"
    insult = lambda k: ("gronk", "blarf")[k % 2] if k % 3 == 0 else None
    docs = [(k, " ".join(filter(None, (prose(20), insult(k), prose(20))))) for k in range(240)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(240)] + [(5, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(table, labels)
    test = [(0, f"{prose(9)} gr0nk {prose(9)}"), (1, f"{prose(9)} g r o n k"), (2, "bl4rrrrf"), (3, prose(50)), (4, None), (5, "")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(test, table.schema), model).collect()}
    assert min(score[k] for k in (0, 1, 2)) > 0.7 and max(score[k] for k in (3, 4, 5)) < 0.3
    disguised = ["grronk", "blarrf", "you are a g r o n k man", "a b l @ r f.", "g r 0 n k a"]
    table = spark.createDataFrame([(k, f"{prose(9)} {x}") for k, x in enumerate(disguised)], table.schema)
    assert min(r.score for r in score_toxicity(table, model).collect()) > 0.7


def test_long_runs_of_spaced_letters_take_seconds_and_tasks_do_not_matter(spark):
    """'gronk' stands for an insult."""
    docs = [(k, f"{prose(20)} {'gronk' if k % 9 == 0 else ''} {prose(20)}") for k in range(360)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 9 == 0)) for k in range(360)], "doc_id long, toxic int")
    model = fit_toxicity_model(table, labels)
    assert fit_toxicity_model(table.repartition(3), labels.repartition(5)).letters.known == model.letters.known
    sampled = fit_toxicity_model(table, labels, max_documents=100)  # all 40 toxic documents, and some 50 others
    run = " ".join(RANDOM.choices("abcdeilmnorstu1", k=100_000))
    test = spark.createDataFrame([(0, run), (1, f"{run} g r 0 n k"), (2, "a gronk"), (3, prose(30))], table.schema)
    begin = time.monotonic()
    for fitted in (model, sampled):
        score = {r.doc_id: r.score for r in score_toxicity(test, fitted).collect()}
        assert score[0] < 0.3 < 0.7 < min(score[1], score[2]) and score[3] < 0.3
    assert time.monotonic() - begin < 60


def test_long_archives_are_written_as_many_small_files(spark):
    """Files are read whole, so a partition of any length must not end up in one file."""
    responses = spark.range(0, 3000, 1, 1).selectExpr("concat('<urn:', id, '>') record_id", "'u' target_uri", "'d' warc_date", "'h' http_headers", "concat('<p>', id) body")
    path = f"{tempfile.mkdtemp()}/warc"
    write_warc(derive_records(responses), path)
    content = [r.content for r in spark.read.format("binaryFile").load(path).select("content").collect()]
    assert sorted(c.count(b"WARC/1.1\r\n") for c in content) == [2000, 2000, 2000]
    assert read_warc(spark, path).where("record_type = 'conversion'").selectExpr("count(DISTINCT block)").first()[0] == 3000


def test_warc_derivatives_survive_a_round_trip(spark):
    page = "<title>T &amp; t</title><script>x</script><p>One <b>two\r\n\r\nWARC/1.1\r\n<a href='/z'>é</a>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX: y", page), ("<urn:uuid:2>", None, None, None, None), (None, "u", "d", "h", "b")]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, body string")
    path = f"{tempfile.mkdtemp()}/warc"
    records = derive_records(responses)
    write_warc(records, path)
    assert sorted(map(tuple, read_warc(spark, path).collect())) == sorted(map(tuple, records.collect()))
    found = {(r.refers_to, r.record_type): r.block for r in records.collect()}
    assert len(found) == 4 and found["<urn:uuid:1>", "conversion"] == "One two WARC/1.1 é"
    assert '"title": "T & t"' in found["<urn:uuid:1>", "metadata"] and "X: y" in found["<urn:uuid:1>", "metadata"]
    archived = records.limit(1).withColumns({"record_type": F.lit("response"), "block": F.lit("HTTP/1.1 200 OK\r\n\r\nbody")})
    assert [(r.http_headers, r.body) for r in http_responses(archived).collect()] == [("HTTP/1.1 200 OK", "body")]
