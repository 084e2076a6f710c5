"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, copy string, size int"


def documents(spark, texts):
    """Documents with columns of names that the stages use inside."""
    rows = [(doc_id, text, "en", "web", len(text or ""), 7, "mine", 3) for doc_id, text in texts]
    return spark.createDataFrame(rows, COLUMNS)


def test_line_stage_keeps_other_columns(spark):
    docs = documents(spark, [(1, "a line that repeats\nown words"), (2, "A line that repeats \n\t"), (3, " \n"), (None, None)])
    rows = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    # Of the second only white space is left; the third had nothing else from the start.
    assert rows.keys() == {1, 3, None}
    assert (rows[1].text, rows[1].n_lines, rows[1].copy) == ("a line that repeats\nown words", 7, "mine")


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(3, text), (1, text + " more"), (2, "other words altogether, six of them"), (5, "again"), (5, "again"), (None, "x y"), (None, "x y"), (7, None)])
    rows = pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "2", "5", "7", "None"]
    assert docs.columns == list(rows[0].asDict())


def test_mixing_and_packing_stages(spark):
    docs = documents(spark, [(i, "some words of a text " * (i + 1)) for i in range(6)] + [(None, None)])
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.copy for r in mixed.collect()} == {"mine"}
    packed = pipeline.pack_sequences(spark, mixed, "")
    assert packed.agg({"length": "sum"}).first()[0] == sum(len(r.text.split()) for r in mixed.collect())


def test_stages_accept_empty_tables(spark):
    docs = documents(spark, [])
    for stage in (pipeline.drop_repeated_lines, pipeline.drop_near_duplicates, pipeline.mix_sources, pipeline.pack_sequences):
        assert stage(spark, docs, "").count() == 0


def test_whole_pipeline(spark, tiny_dir):
    assert pipeline.run(spark, tiny_dir).count() > 0
