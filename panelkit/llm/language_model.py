"""Scoring texts with an n-gram model of the whole collection.

The model is a backoff automaton.  Its states are n-grams.  From the state of the
last words, each word that followed there has an arc with its share of the state's
count, and the failure arc leads to the state that forgets the oldest word.  What the
failure arc weighs depends on the state's length and on how often it was seen.  It is
learned by leaving out one place at a time: the share of places where a state known
from elsewhere is followed by a word that never follows it elsewhere.  One walk over a text from left to right carries
the state along and adds up log-probabilities.  As a state is just the last words,
numpy looks up the arcs of a block of texts together.

The model is as large as the collection and is never in one place.  Documents are
dealt into blocks.  A block sends the words and pairs it holds, with their counts in
its training texts, to the tasks that add them up, and gets back the collection's
counts.  Longer runs follow in turns, but only those that another block may hold too,
as it holds both their shorter runs; a block counts the others itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import exchange
from panelkit.llm.wordhash import SPACES, TextBlock, blocks, mix

ORDER = 3
BLOCK_BYTES = 10 << 20
HELD_OUT_PART = 10
_END = np.uint64(0x656E64)
_ADDED = 0.1
_DISCOUNT = 0.5
_CLASSES = 64
_AT_ONCE = 2  # runs up to this length are sent in the first turn
_WEIGHTS = 0  # the kind under which the numbers behind the failure arcs' weights are added up


class _Tokens:
    """All tokens of a block, texts in order of their row: words, then one end each."""

    def __init__(self, texts: pa.Array):
        hashes, counts = [], []
        for part in blocks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            words = TextBlock(part.column("text"), lower=True).words(SPACES)
            hashes.append(np.insert(words.hashes, words.first[1:], _END))
            counts.append(words.counts + 1)
        self.hashes, self.counts = np.concatenate(hashes), np.concatenate(counts)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per n: the distinct n-grams and, for each token, which of them ends there.

        Before its first word a text has an end, and nothing before that.
        """
        place = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], self.counts)
        grams = self.hashes
        yield np.unique(grams, return_inverse=True)
        for n in range(2, order + 1):
            before = np.where(place >= n - 1, np.roll(self.hashes, n - 1), _END if n == 2 else np.uint64(0))
            if n > 2:
                before = np.where(place == n - 2, _END, before)
            grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + before + np.uint64(n))
            yield np.unique(grams, return_inverse=True)


def _counted(texts: pa.Table, answers: pa.Table | None, order: int) -> Iterator[tuple[_Tokens, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
    """Per n: the tokens, the distinct n-grams that are sent, their counts here, the n-gram of each token, and its count everywhere.

    The last is None where there is no answer yet.
    """
    tokens = _Tokens(texts.column("text").combine_chunks())
    learn = np.repeat(~texts.column("held_out").to_numpy(), tokens.counts)
    elsewhere = np.ones(len(tokens.hashes), bool)
    for n, (grams, at) in enumerate(tokens.grams(order), 1):
        own = np.bincount(at[learn], minlength=len(grams))
        if n > _AT_ONCE:
            before = np.roll(elsewhere, 1)
            before[tokens.first[:-1]] = True
            elsewhere &= before
        asked = np.zeros(len(grams), bool)
        asked[at] = elsewhere
        if answers is None or n not in answers.column("n").unique().to_pylist():
            yield tokens, grams[asked], own[asked], at, None
            continue
        totals, known = own.astype(np.float64), np.zeros(len(grams), bool)
        totals[asked], known[asked] = exchange.received(answers, n)[0], exchange.shared(answers, n)
        if n >= _AT_ONCE:
            elsewhere = known[at]
        yield tokens, grams[asked], own[asked], at, totals[at]


def _sent(texts: pa.Table, answers: pa.Table | None, longest: int, buckets: int) -> pa.Table:
    """The block's unanswered n-grams that another block may hold, with their counts in its training texts."""
    block = texts.column("block")[0].as_py()
    counted = enumerate(_counted(texts, answers, longest), 1)
    return pa.concat_tables([exchange.sent(block, n, grams, own, buckets) for n, (_, grams, own, _, total) in counted if total is None])


def _sent_next(n: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda texts, answers: _sent(texts, answers, n, buckets)


def _arcs(texts: pa.Table, answers: pa.Table, order: int) -> Iterator[tuple[_Tokens, np.ndarray, np.ndarray]]:
    """Per n: the tokens, the count of the arc that each takes from the state of n - 1 words, and that state's count."""
    state = np.empty(0)
    for tokens, _, _, _, count in _counted(texts, answers, order):
        before = np.roll(state, 1) if len(state) else np.full(len(count), exchange.received(answers, 1)[2])
        if len(state):
            before[tokens.first[:-1]] = ends
        else:
            ends = count[tokens.first[1] - 1]
        yield tokens, count, before
        state = count


def _class(before: np.ndarray) -> np.ndarray:
    """States with about the same count: 1, 2-3, 4-7, ..."""
    return np.frexp(np.maximum(before, 1))[1] - 1


def _single_arcs(order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per class of states, training tokens whose state was seen elsewhere too, and those of them whose arc was not.

    Without the token's own place its state has one count less, which decides its class.
    """

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = np.zeros((order + 1, _CLASSES, 2), np.int64)
        for n, (tokens, count, before) in enumerate(_arcs(texts, answers, order), 1):
            learn = np.repeat(~texts.column("held_out").to_numpy(), tokens.counts) & (before > 1)
            of = _class(before - 1)
            found[n, :, 0] = np.bincount(of[learn], minlength=_CLASSES)
            found[n, :, 1] = np.bincount(of[learn & (count == 1)], minlength=_CLASSES)
        return exchange.sent(texts.column("block")[0].as_py(), _WEIGHTS, np.arange(found.size, dtype=np.uint64), found.ravel(), 1)

    return run


def _walk(order: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, distinct, total = exchange.received(answers, 1)
        seen = exchange.received(answers, _WEIGHTS)[0].reshape(-1, _CLASSES, 2)
        failure = (seen[:, :, 1] + 1) / (seen[:, :, 0] + 2)
        for n, (tokens, count, before) in enumerate(_arcs(texts, answers, order), 1):
            if n == 1:
                known = count > 0
                base = np.log10((count + _ADDED) / (total + _ADDED * (distinct + 1)))
                chance = np.where(known, count - _DISCOUNT, max(1.0, _DISCOUNT * distinct)) / max(1, total)
            else:
                back = np.where(before > 0, failure[n][_class(before)], 1.0)
                chance = (1 - back) * count / np.maximum(before, 1) + back * chance
        add = lambda values: np.add.reduceat(values, tokens.first[:-1])
        return pa.table(
            {
                "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
                "n_tokens": pa.array(tokens.counts.astype(np.int64)), "n_known": pa.array(add(known.astype(np.int64))),
                "train_tokens": pa.array(np.full(len(tokens.counts), total, np.int64)),
                "base_score": pa.array(add(base)), "score": pa.array(add(np.log10(chance))),
            }
        )

    return run


def held_out(part: int = HELD_OUT_PART) -> Column:
    """Whether a document is kept from the model, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % part == 0


def score_texts(docs: DataFrame, learn_from: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with the model of the texts for which ``learn_from`` holds.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    of the model), ``train_tokens``, ``base_score`` (single words, 0.1 added to
    each count) and ``score``, both log10 probabilities.  A null text is empty:
    its end alone is scored.  Words the model lacks count as one unknown word.
    An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), (~learn_from).alias("held_out"))
    texts, n_blocks = exchange.in_blocks(texts, block_bytes)
    by_block = texts.groupBy("block")
    answered = lambda rows: exchange.added_up(rows).repartition("block")  # once; every later turn reads it again
    answers = answered(by_block.applyInArrow(lambda own: _sent(own, None, min(order, _AT_ONCE), n_blocks), exchange.SENT))
    for n in range(_AT_ONCE + 1, order + 1):
        answers = answers.union(answered(by_block.cogroup(answers.groupBy("block")).applyInArrow(_sent_next(n, n_blocks), exchange.SENT)))
    answers = answers.union(answered(by_block.cogroup(answers.groupBy("block")).applyInArrow(_single_arcs(order), exchange.SENT)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _walk(order),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under the model of those that are not held out."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out())
