"""Each stage of the corpus pipeline on odd rows, and all of them in a row; texts and credentials are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from admitflow.functions.storage import ensure_checkpoint_dir

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdeilmnorstu", k=RANDOM.randint(2, 9))) for _ in range(600)]
#: Columns that operators use themselves come along untouched.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, n_words string, clean_text string, secrets int, found int"
EXTRA = (7, "w", None, 3, 4)


def prose(n: int = 90) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n)) + "."


def table(spark, texts: dict | list[tuple], lang: str | None = "aa"):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(k, t, lang, None, len(t or ""), *EXTRA) for k, t in rows], SCHEMA)


def collected(stage, spark, docs) -> list:
    ensure_checkpoint_dir(spark)
    out = stage(spark, docs, "")
    assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    rows = out.collect()
    assert all(tuple(r)[5:] == EXTRA for r in rows)
    return rows


def test_language_stage_rejects_only_texts_without_letters(spark):
    docs = table(spark, [(1, prose()), (1, prose()), (None, prose()), (3, None), (4, ""), (5, "12 !?")])
    rows = collected(corpus_pipeline.identify_language, spark, docs)
    assert sorted((r.doc_id or 0, r.lang) for r in rows) == [(0, "aa"), (1, "aa"), (1, "aa")]
    assert len(collected(corpus_pipeline.identify_language, spark, table(spark, {1: prose(), 2: "7"}, lang=None))) == 2


def test_quality_stage_keeps_prose_without_its_menu_lines(spark):
    text = prose()
    docs = table(spark, {1: f"Home | News | About\n{text}", 2: None, 3: "", 4: "Home | News | About\n" * 40, 5: text * 300})
    rows = {r.doc_id: r for r in collected(corpus_pipeline.clean_lines, spark, docs)}
    assert rows[1].text == text and rows[1].n_chars == len(text) and not rows.keys() & {2, 3, 4}


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    first, second, third = prose(300), prose(300), prose(300)
    near = first.replace(first.split()[150], "changed", 1)
    # Document 6 repeats document 1 in one of its rows only, so it stays whole.
    docs = table(spark, [(1, first), (2, near), (3, first), (4, second), (4, second), (6, first), (6, third), (None, first), (8, None), (9, None)])
    rows = collected(corpus_pipeline.drop_copies, spark, docs)
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 4, 4, 6, 6, 8, 9]


def test_secret_stage_redacts_rows_with_null_and_repeated_ids(spark):
    secret = lambda: "".join(RANDOM.choices("0123456789abcdef", k=32))
    texts = [(k, f"{prose(9)} password={secret()} {prose(5)}") for k in [None, None, *[1] * 20]]
    clean = [(50 + k, f"{prose(9)} {RANDOM.randrange(10**15, 10**16)} {prose(5)}") for k in range(20)] + [(90, None), (91, "")]
    rows = collected(corpus_pipeline.redact, spark, table(spark, texts + clean))
    assert sum("password=[secret]" in (r.text or "") for r in rows) == 22
    assert {r.doc_id: r.text for r in rows if (r.doc_id or 0) >= 50} == dict(clean)


def test_run_packs_what_the_stages_keep(spark):
    ensure_checkpoint_dir(spark)
    text = prose(300)
    folder = tempfile.mkdtemp()
    table(spark, {1: text, 2: text, 3: prose(), 4: None, 5: "short", 6: prose(2000)}).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {1, 3, 6}
    for k in (1, 3, 6):
        assert sum(r.length for r in pieces if r.doc_id == k) == next(r.doc_tokens for r in pieces if r.doc_id == k)


def test_run_on_an_empty_table_gives_no_pieces(spark):
    ensure_checkpoint_dir(spark)
    folder = tempfile.mkdtemp()
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
