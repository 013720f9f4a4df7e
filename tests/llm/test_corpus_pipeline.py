"""Stages of the corpus pipeline on made-up texts with NULLs, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_copies, drop_repeated_lines, drop_toxic, mix_to_targets, pack, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CALM = "the river runs past the old mill and the garden"


def documents(spark, rows):
    """rows: (doc_id, text); the further columns have the names of what the operators find."""
    full = [(i, t, "en", "b" if k % 3 else "a", len(t) if t else 0) for k, (i, t) in enumerate(rows)]
    docs = spark.createDataFrame(full, COLUMNS).repartition(3)
    return docs.withColumns({c: F.lit(7) for c in ("id", "key", "rows", "copies", "runs", "_id", "_key", "root", "row")})


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


ODD = [(None, None), (1, None), (2, ""), (3, " \n"), (None, "nobody numbered this text"), (4, f"{CALM} four"), (4, f"{CALM} four")]


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """A folder with labels: every tenth text holds a word that marks it as toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, f"{CALM} {' '.join(str(100 * i + k) for k in range(20))} {'grubnik' if i % 10 == 0 else 'stone'}") for i in range(10, 910)]
    spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    documents(spark, ODD + rows).select(*(c.split()[0] for c in COLUMNS.split(", "))).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_toxic_texts_go(spark, labelled):
    folder, rows = labelled
    docs = documents(spark, ODD + rows)
    kept = drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted(ODD + [r for r in rows if r[0] % 10], key=str)


def test_repeated_passages_go(spark):
    passage = "".join(f"Sentence number {w} stands in both of these texts. " for w in ("one", "two", "three", "four"))
    docs = documents(spark, [*ODD, (10, f"A first text of its own.\n{passage}\nIts end."), (11, f"Another beginning here.\n{passage}\nAnother end."), (12, passage)])
    kept = drop_repeated_lines(spark, docs, "")
    got = dict(r for r in texts(kept) if r[0] and r[0] >= 10)
    assert kept.columns == docs.columns and set(got) == {10, 11}
    assert passage in got[10] and "Sentence" not in got[11] and "Another end." in got[11]
    assert texts(kept.where("doc_id < 10 OR doc_id IS NULL")) == sorted(ODD, key=str)
    assert kept.where("n_chars != length(text)").count() == 0


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [*ODD, (10, long), (11, f"{long} more"), (None, f"{long} more"), (12, long[::-1]), (None, "nobody numbered this text")]
    kept = drop_near_copies(spark, documents(spark, rows), "")
    assert texts(kept) == sorted([*ODD[:-1], (10, long), (12, long[::-1])], key=str)


def test_mix_meets_targets_with_repeated_rows(spark):
    rows = [*ODD, *((10, f"{CALM} ten") for _ in range(500)), *((i, f"{CALM} {i}") for i in range(20, 520))]
    docs = documents(spark, rows)
    taken = mix_to_targets(spark, docs, "")
    assert taken.columns == docs.columns and taken.where("trim(text) = '' OR text IS NULL").count() == 0
    words = F.size(F.split(F.trim("text"), r"\s+"))
    total = docs.where("text IS NOT NULL AND trim(text) NOT IN ('', '\n')").agg(F.sum(words)).first()[0]
    assert abs(taken.agg(F.sum(words)).first()[0] - total) < 40


def test_all_stages_in_a_row(spark, labelled):
    folder, rows = labelled
    assert [name for name, _ in STAGES] == ["toxicity", "line_dedup", "jaccard_join", "mixing", "packing"]
    packed = run(spark, folder)
    assert packed.count() > 0 and packed.columns == pack(spark, documents(spark, rows), folder).columns
