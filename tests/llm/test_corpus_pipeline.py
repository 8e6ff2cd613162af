"""Stages of the corpus pipeline over rows with missing, repeated and shared ids."""

import corpus_pipeline
import pytest


def _pairs(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_row_stays_of_each_group(spark, documents):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [
        (None, text("a")), (None, text("a")), (None, text("a") + " end"),  # no ids
        (3, text("b")), (3, text("b")), (4, text("b") + " end"),  # a batch loaded twice
        (5, text("c")), (5, text("d")), (2, text("d")), (None, text("d")),  # two texts under one id
        (6, text("e")), (7, None), (7, None), (8, ""),
    ]
    got = _pairs(corpus_pipeline.keep_one_of_each(spark, documents(rows), ""))
    without_ids = [pair for pair in got if pair[0] is None]
    assert len(without_ids) == 1 and without_ids[0] in rows[:3]
    assert [p for p in got if p[0] is not None] == sorted([rows[3], rows[6], rows[8], *rows[10:]], key=str)


def test_leaks_go_row_by_row(spark, documents, scratch):
    passage = " ".join(f"question{k}" for k in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"see {passage}"), (None, "clean"), (1, f"{passage} too"), (1, "clean as well"), (2, None), (2, None)]
    got = _pairs(corpus_pipeline.drop_benchmark_leaks(spark, documents(rows), scratch))
    assert got == sorted([rows[1], rows[3], rows[4], rows[5]], key=str)


CLASHING = ("weight", "secrets", "copy", "target", "size", "score", "_key", "_row", "copies", "component_id", "item_ids", "hits", "a.b")


def _odd_documents(spark, rows):
    """Documents with columns named like those that the stages work with, each holding the row's number."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` long" for c in CLASHING)
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), *[place] * len(CLASHING)) for place, (i, text, source) in enumerate(rows)], schema)


def _tables(spark, folder, docs):
    """A folder with the documents, a benchmark of one item, and labels for some documents."""
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(f"question{k}" for k in range(12)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(1, 9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


ODD_ROWS = [
    (1, "A text of some words that says this and that, and then ends.", "a"), (2, "Another one, about rivers and the towns along them.", None),
    (3, None, "a"), (3, None, "a"), (4, "", "b"), (None, "No id here, but words enough for a row.", ""), (5, "token = abcdefabcdef1234", "b"),  # a made-up secret
    (6, "long " * 30_000, "a"), (7, "The same row twice.", "b"), (7, "The same row twice.", "b"),
]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_leave_other_columns_alone(spark, scratch, name, stage):
    docs = _odd_documents(spark, ODD_ROWS)
    folder = _tables(spark, scratch, docs)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    found = result.collect()
    assert found and all(len({row[c] for c in CLASHING}) == 1 for row in found)
    for row in found:
        i, text, source = ODD_ROWS[row["weight"]]
        assert (row["doc_id"], row["source"]) == (i, source)
        assert row["text"] == ("[secret]" if name == "secrets" and i == 5 else text)
    if name in ("decontamination", "secrets"):
        assert len(found) == len(ODD_ROWS)
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_run_with_odd_columns_and_without_documents(spark, scratch):
    docs = _odd_documents(spark, ODD_ROWS)
    assert corpus_pipeline.run(spark, _tables(spark, f"{scratch}/some", docs)).columns == docs.columns
    assert corpus_pipeline.run(spark, _tables(spark, f"{scratch}/none", docs.limit(0))).collect() == []
