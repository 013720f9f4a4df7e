"""Toxicity scores from weak supervision.

Words and word beginnings that mark toxic texts are found in labelled documents. They make
up many voters: word lists and patterns that vote "toxic" or stay silent. A generative
label model learns from the votes on all documents how reliable each voter is and which
voters repeat each other. Its posterior labels, not the original ones, train a linear
classifier on the single words and beginnings, which then scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.shingles import mix, shingle_set
from encore.llm.tables import text_key, written

#: Insults that vote from the start, also where labels are few.
LEXICON = ("idiot", "idiots", "moron", "morons", "stupid", "scum", "loser", "losers", "worthless", "pathetic", "disgusting",
           "imbecile", "dumbass", "asshole", "bastard", "retard", "scumbag", "dimwit", "halfwit", "jackass")
LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
#: Share of toxic texts where no labels tell.
USUAL_SHARE = 0.1
WORD_VOTERS, PATTERN_VOTERS = 7, 5
VOTERS = WORD_VOTERS + PATTERN_VOTERS


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words, and their beginnings marked by an asterisk."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


def fold_of(id_: Column) -> Column:
    """The fifth of documents that an id belongs to; fold 0 is never learned from."""
    return F.crc32(F.col(id_).cast("string") if isinstance(id_, str) else id_.cast("string")) % 5


def _labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most: int) -> DataFrame:
    """A fixed sample of at most `most` labelled documents outside fold 0, without near copies."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & (fold_of("doc_id") != 0))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumnRenamed("doc_id", "_labelled")
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("_labelled"))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, 5) for t in batch["text"]]
            for k in range(4):
                least = [int(mix(s + np.uint64(k)).min().view(np.int64)) if len(s) else 0 for s in sets]
                batch[f"m{k}"] = np.array(least, dtype=np.int64)
            yield batch

    signs = [f"m{k}" for k in range(4)]
    sample = written(
        rows.select("id", "text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(
            signed, "id long, text string, toxic int, " + ", ".join(f"{m} long" for m in signs)
        ), "labelled_texts")
    ids = sample.select("id", *signs)
    for m in signs:  # a near copy shares one of the four with high probability
        ids = ids.groupBy(m).agg(F.min_by(F.struct("id", *signs), "id").alias("row")).select("row.*")
    return sample.join(written(ids.select("id").distinct(), "labelled_ids"), "id", "left_semi").select("id", "text", "toxic")


def _marking_terms(sample: DataFrame, most: int) -> tuple[list[str], float]:
    """Up to `most` terms that mark toxic texts (19 of 20 or more, and beyond chance), those that together cover the texts first; the share of such texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Counter(), Counter()]
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(terms(text))
            every = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"term": every, "clean": [found[0][t] for t in every], "toxic": [found[1][t] for t in every]})

    counts = written(
        sample.select("text", "toxic").mapInPandas(counted, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "term_counts")
    all_texts, toxic_texts = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic_texts or toxic_texts == all_texts:
        return list(LEXICON), USUAL_SHARE
    share, rate = toxic_texts / all_texts, F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Chernoff's bound: chance alone reaches this evidence for less than one in a hundred of such samples.
    clean_part = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    evidence = F.col("toxic") * F.log(rate / share) + clean_part
    bound = float(np.log(100 * max(counts.count(), 1)))
    strong = counts.where((F.col("toxic") > 0) & (rate >= 0.95)).withColumn("evidence", evidence).where(F.col("evidence") > bound)
    candidates = [r.term for r in strong.orderBy(F.desc("evidence"), "term").limit(most).collect()]

    known = set(candidates)

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"found": [sorted(terms(t) & known) for t in batch["text"]]})

    texts = [set(r.found) for r in sample.where("toxic = 1").select("text").mapInPandas(matched, "found array<string>").collect()]
    chosen = []
    while texts:
        best, covered = max(Counter(t for found in texts for t in found).items(), key=lambda x: (x[1], x[0]), default=("", 0))
        if covered < 3:
            break
        chosen.append(best)
        texts = [found for found in texts if best not in found]
    # Words that a chosen beginning covers still make voters of their own.
    words = [t for t in candidates if not t.endswith("*")]
    # A list word that stands in more clean than toxic texts is harmless here and has no vote.
    harmless = {r.term for r in counts.where(F.col("term").isin(*LEXICON) & (F.col("clean") > F.col("toxic"))).collect()}
    return list(dict.fromkeys([*chosen, *words, *(t for t in LEXICON if t not in harmless)])), share


def fit_label_model(votes: np.ndarray, counts: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """Posterior chance of "toxic" for each combination of votes, seen `counts` times.

    Expectation and maximisation with a given share of toxic texts, over voters that are
    independent given the label; one that is correlated with others beyond that counts for less.
    """
    votes, weight = votes.astype(float), counts / counts.sum()
    # Voters that agree with others are trusted first.
    off = votes - weight @ votes
    agreement = np.maximum((off * weight[:, None]).T @ off, 0)
    trust = (agreement.sum(axis=1) - np.diag(agreement)) / np.maximum(np.diag(agreement), 1e-9) + 0.1
    chance = 1 / (1 + np.exp(-(np.log(share / 10) + 6 * votes @ (trust / trust.max()))))
    # Silence of one voter says nothing; silence of all is a vote of its own.
    votes = np.column_stack([votes, ~votes.any(axis=1)])
    for _ in range(rounds):
        rates, independence = [], np.ones(votes.shape[1])
        for label in (chance, 1 - chance):
            w = weight * label
            rate = np.clip((w @ votes + 1e-6) / (w.sum() + 2e-6), 1e-6, 1 - 1e-6)
            rates.append(rate)
            if label is chance:
                off = votes - rate
                spread = np.sqrt(np.maximum((w / max(w.sum(), 1e-12)) @ off**2, 1e-4))
                linked = (off * (w / max(w.sum(), 1e-12))[:, None]).T @ off / np.outer(spread, spread)
                independence = 1 / (1 + np.maximum(linked - np.eye(len(rate)), 0).clip(0, 1).sum(axis=1))
        yes = votes @ (independence * np.log(rates[0] / rates[1]))
        chance = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + yes, -30, 30)))
    return chance


def _fit_linear(features: np.ndarray, chance: np.ndarray, counts: np.ndarray, usual: float = 10.0) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton steps.

    A weak ridge pulls weights to `usual`, which a term keeps that no training text holds.
    """
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([1e-2] * features.shape[1] + [1e-6])
    usual_w = np.array([usual] * features.shape[1] + [0.0])
    w = usual_w.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge, x.T @ (counts * (chance - p)) - ridge @ (w - usual_w))
        w = w + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    max_labelled: int = 20_000, max_terms: int = 2_000,
) -> DataFrame:
    """One row per input row: id, key (hash of the text), held_out, score, predicted.

    `labels` has doc_id and toxic (0, 1; other values are ignored). At most `max_labelled`
    labelled documents are learned from, none of fold 0, and the `max_terms` terms with the
    strongest evidence are looked at, next to the built-in word list. NULL and empty texts score like
    any text without marked words; with no toxic label at hand only the built-in word list
    votes. Ids may repeat or be NULL (not held out). Other columns are ignored.
    """
    marked, share = _marking_terms(_labelled_texts(docs, labels, id_col, text_col, max_labelled), max_terms)
    place = {t: i for i, t in enumerate(marked)}
    known = frozenset(marked)
    voter = [i % WORD_VOTERS if not t.endswith("*") else WORD_VOTERS + i % PATTERN_VOTERS for i, t in enumerate(marked)]

    def voted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(place[t] for t in terms(text) & known) for text in batch.pop("text")]
            batch["found"] = found
            batch["votes"] = np.array([sum(1 << v for v in {voter[i] for i in f}) for f in found], dtype=np.int32)
            yield batch

    base = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    kind = base.schema["id"].dataType.simpleString()
    rows = written(base.mapInPandas(voted, f"id {kind}, key long, found array<int>, votes int"), "toxicity_votes")

    # The votes of all documents come down to at most 2 ** VOTERS combinations.
    seen = rows.groupBy("votes").count().orderBy("votes").toPandas()
    if not len(seen):
        seen = pd.DataFrame({"votes": [0], "count": [1]})
    bits = (seen["votes"].to_numpy()[:, None] >> np.arange(VOTERS)) & 1
    chance = dict(zip(seen["votes"], fit_label_model(bits, seen["count"].to_numpy(), min(0.5, share))))

    train = rows.where(fold_of("id") != 0).orderBy(F.xxhash64("id", "key")).limit(max_labelled).select("found", "votes").toPandas()
    # Texts with the same terms have the same votes, so each set of terms is one weighted row.
    votes = {(): 0} | {tuple(f): v for f, v in zip(train["found"], train["votes"])}
    seen_sets = Counter([(), *map(tuple, train["found"])])
    features = np.zeros((len(votes), len(marked)))
    for i, f in enumerate(votes):
        features[i, list(f)] = 1.0
    soft = np.array([chance.get(v, 0.01) for v in votes.values()])
    weights, bias = _fit_linear(features, soft, np.array([seen_sets[f] for f in votes], dtype=float))

    weight = F.array(*(F.lit(float(w)) for w in weights))
    total = F.aggregate("found", F.lit(float(bias)), lambda s, i: s + F.get(weight, i))
    score = 1 / (1 + F.exp(-total))
    return rows.select(
        F.col("id").alias(id_col), "key", F.coalesce(fold_of("id") == 0, F.lit(False)).alias("held_out"),
        score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
    )
