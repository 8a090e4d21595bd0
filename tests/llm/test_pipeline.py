"""Every pipeline stage over small made-up documents: null and repeated ids, repeated rows, clashing columns."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, n_chars long, score string, n_lines string, __hash string"


def random_text(seed: int, n: int = 80) -> str:
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


def table_of(spark, rows):
    """Documents with columns that operators also use for their own results."""
    return spark.createDataFrame([(i, t, len(t or ""), f"s{i}", "own", None) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A benchmark of one item, and no labels."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, random_text(99, 40)), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all(r.score == f"s{r.doc_id}" and r.n_lines == "own" for r in rows)
    return Counter((r.doc_id, r.text) for r in rows)


def test_without_labels_all_documents_stay(spark, folder):
    rows = [(1, random_text(1)), (None, None), (2, "")]
    assert kept(pipeline.keep_good_quality(spark, table_of(spark, rows), folder)) == Counter(rows)


def test_quality_model_drops_what_it_rejects(spark, tmp_path):
    # Made-up texts: good ones use words a*, bad ones words b*.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 30, 40))) for i in range(400)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert kept(pipeline.keep_good_quality(spark, table_of(spark, rows), str(tmp_path))) == Counter(r for r in rows if r[0] % 2 == 0)


def test_shared_lines_go_and_characters_are_counted_again(spark, folder):
    rows = [(i, f"{random_text(i)}\nShared footer") for i in range(12)] + [(None, None), (50, "")]
    out = pipeline.drop_shared_lines(spark, table_of(spark, rows), folder)
    assert kept(out) == Counter((i, t and t.removesuffix("\nShared footer")) for i, t in rows)
    assert out.where("n_chars <> length(text)").isEmpty()


def test_one_document_of_each_group_stays(spark, folder):
    a, b, c, d = map(random_text, range(4))
    rows = [(3, a), (4, a), (4, a), (5, b), (5, b), (None, c), (None, c), (None, d), (3, d), (7, None), (8, ""), (4, random_text(9))]
    out = kept(pipeline.keep_one_of_near_duplicates(spark, table_of(spark, rows), folder))
    assert out == Counter([(3, a), (5, b), (None, c), (3, d), (7, None), (4, random_text(9))])


def test_only_leaking_documents_go(spark, folder):
    leak, clean = f"{random_text(5)} {random_text(99, 40)} {random_text(6)}", random_text(7)
    rows = [(1, leak), (1, clean), (None, leak), (None, clean), (2, None), (3, "")]
    assert kept(pipeline.drop_benchmark_leaks(spark, table_of(spark, rows), folder)) == Counter(r for r in rows if r[1] != leak)


def test_empty_tables_pass_every_stage(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    for _, stage in pipeline.STAGES:
        assert stage(spark, table_of(spark, []), folder).count() == 0
