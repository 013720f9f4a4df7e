"""Language identification: held-out accuracy, filter answers and odd rows; all texts are made up."""

import numpy as np
from pyspark.sql import functions as F

from encore.llm.languages import identify_languages, learn_filter, ngrams
from encore.llm.queries import identify_text_languages
from tests.llm.texts import ODD, stored

SCHEMA = "doc_id long, text string, lang string, score string, held_out string"
WORDS = {"aa": ["kolo", "mira", "selo", "vona"], "bb": ["thrung", "ghast", "wrent", "blark"], "cc": ["ñuña", "çaré", "öße", "ñomé"]}


def rows_of(languages, start=10, copies=60):
    return [
        (start + i * len(languages) + k, " ".join(WORDS[lang][(i + j * j) % 4] for j in range(1 + i % 7)), lang, "x", "y")
        for i in range(copies) for k, lang in enumerate(languages)
    ]


def test_held_out_accuracy_on_stored_texts(spark, folder):
    got = identify_text_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = got.join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    right, n = held.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right / n > 0.98


def test_odd_rows(spark):
    odd = [(i, t, "aa", "x", "y") for i, t in ODD] + [(7, "123 !?", "bb", "x", "y"), (8, "kolo ghast", None, "x", "y"), (None, "ñuña", "cc", "x", "y")]
    docs = spark.createDataFrame(odd + rows_of(list(WORDS)), SCHEMA).repartition(3)
    got = identify_languages(docs).toPandas()
    assert len(got) == docs.count()
    assert set(got[got["doc_id"].isin([1, 2, 3, 7])]["lang_pred"]) == {"und"}
    assert got["score"].between(0, 1).all() and not got[got["doc_id"].isna()]["held_out"].any()
    truth = {r[0]: r[2] for r in rows_of(list(WORDS))}
    assert all(p == truth[i] for i, p in zip(got["doc_id"], got["lang_pred"]) if i in truth)
    assert set(identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).toPandas()["lang_pred"]) == {"und"}
    assert identify_languages(docs.limit(0)).collect() == []
    assert identify_languages(stored(spark)).count() == stored(spark).count()


def test_filter_names_all_languages_of_an_ngram(spark):
    """Nothing is missed, and the languages past the first cell word answer too."""
    names = [f"l{i:02}" for i in range(70)]
    texts = [(f"{chr(0x4E00 + i)}{chr(0x5E00 + i)} both", name) for i, name in enumerate(names) for _ in range(3)]
    model = learn_filter(spark.createDataFrame(texts, "text string, lang string"), cells=1 << 14)
    assert sorted(model.languages) == names
    for i in (0, 35, 69):
        found, total = model.hits(chr(0x4E00 + i) + chr(0x5E00 + i))
        assert found[model.languages.index(names[i])] == total
    assert (model.hits("both")[0] == model.hits("both")[1]).all()
    assert (model.false_rates() < 0.01).all()


def test_ngrams_of_a_word():
    def pack(s):
        return sum(ord(c) << (21 * i) for i, c in enumerate(reversed(s)))

    got = np.concatenate(list(ngrams("Ab-1")))
    assert sorted(got.tolist()) == sorted(map(pack, [" ", "a", "b", " ", " a", "ab", "b ", " ab", "ab "]))
    assert list(ngrams(None)) == [] and list(ngrams("42 !")) == []
