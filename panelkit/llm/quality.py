"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, yet one bad passage can be what makes a
document bad.  Every passage of ``PASSAGE_WORDS`` words is encoded; a gated
attention, learned together with the encoder from the document labels alone,
says how much each passage counts, and the weighted sum of the encoded passages
is scored.

Passages are described by how their bytes are spread, how long their words are
and how often words repeat, which works for any language and needs no
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.sizes import kept, small_side
from panelkit.llm.wordhash import SPACES, TextBlock, blocks

PASSAGE_WORDS = 64
SAMPLE_DOCUMENTS = 4000
SAMPLE_PASSAGES = 100
THRESHOLD = 0.3
HELD_OUT_PART = 5
_BYTES = 129
_LENGTHS = 16
N_FEATURES = _BYTES + _LENGTHS + 2


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text (a text has one at least)."""
    block = TextBlock(texts)
    words = block.words(SPACES)
    passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    text_of = words.text_of()
    of_word = first[text_of] + (np.arange(len(text_of)) - words.first[text_of]) // PASSAGE_WORDS
    total = first[-1]
    features = np.zeros((total, N_FEATURES), np.float32)

    lengths = words.end - words.start
    of_byte = np.repeat(of_word, lengths)
    inside = np.repeat(words.start - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(len(of_byte))
    values = np.minimum(block.data[inside], _BYTES - 1).astype(np.int64)
    features[:, :_BYTES] = np.bincount(of_byte * _BYTES + values, minlength=total * _BYTES).reshape(total, _BYTES)
    n_bytes = np.maximum(1, features[:, :_BYTES].sum(axis=1, keepdims=True))
    features[:, :_BYTES] = np.sqrt(features[:, :_BYTES] / n_bytes)

    n_words = np.maximum(1, np.bincount(of_word, minlength=total))
    spread = np.bincount(of_word * _LENGTHS + np.minimum(lengths, _LENGTHS) - 1, minlength=total * _LENGTHS)
    features[:, _BYTES:-2] = np.sqrt(spread.reshape(total, _LENGTHS) / n_words[:, None])
    order = np.lexsort((words.hashes, of_word))
    again = (np.diff(of_word[order], prepend=-1) == 0) & (np.diff(words.hashes[order], prepend=np.uint64(0)) == 0)
    features[:, -2] = np.bincount(of_word[order], weights=again, minlength=total) / n_words
    features[:, -1] = n_words / PASSAGE_WORDS
    return features, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageNet:
    """Encoder, gated attention and scorer of the weighted passages."""

    def __init__(self, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        new = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.center, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)
        self.weights = {
            "encode": new(N_FEATURES, hidden), "encode_0": np.zeros(hidden, np.float32),
            "look": new(hidden, hidden), "gate": new(hidden, hidden), "attend": new(hidden), "score": new(hidden),
            "score_0": np.zeros(1, np.float32),
        }

    def forward(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each document, whose passages start at ``first``."""
        w = self.weights
        x = (features - self.center) * self.scale
        encoded = np.tanh(x @ w["encode"] + w["encode_0"])
        look, gate = np.tanh(encoded @ w["look"]), _sigmoid(encoded @ w["gate"])
        logits = np.clip((look * gate) @ w["attend"], -30, 30)
        counts = np.diff(first)
        attention = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first[:-1]), counts))
        attention /= np.repeat(np.add.reduceat(attention, first[:-1]), counts)
        pooled = np.add.reduceat(attention[:, None] * encoded, first[:-1])
        return _sigmoid(pooled @ w["score"] + w["score_0"]), (x, encoded, look, gate, attention, pooled)

    def _gradient(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.weights, np.diff(first)
        score, (x, encoded, look, gate, attention, pooled) = self.forward(features, first)
        gap = (score - labels) / len(labels)
        to_pooled = np.repeat(gap[:, None] * w["score"], counts, axis=0)
        to_attention = (to_pooled * encoded).sum(axis=1)
        mean = np.repeat(np.add.reduceat(to_attention * attention, first[:-1]), counts)
        to_logit = attention * (to_attention - mean)
        to_look = to_logit[:, None] * w["attend"] * gate * (1 - look**2)
        to_gate = to_logit[:, None] * w["attend"] * look * gate * (1 - gate)
        to_encoded = attention[:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_encoded *= 1 - encoded**2
        return {
            "encode": x.T @ to_encoded, "encode_0": to_encoded.sum(axis=0),
            "look": encoded.T @ to_look, "gate": encoded.T @ to_gate, "attend": (look * gate).T @ to_logit,
            "score": pooled.T @ gap, "score_0": gap.sum(keepdims=True),
        }

    def train(self, features: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64, seed: int = 0) -> None:
        """Fit document labels by Adam with some weight decay."""
        everything = np.concatenate(features)
        self.center = everything.mean(axis=0)
        self.scale = 1 / np.maximum(everything.std(axis=0), 0.02)
        draw, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for start in range(0, len(order), batch):
                chosen, step = order[start : start + batch], step + 1
                first = np.concatenate([[0], np.cumsum([len(features[i]) for i in chosen])])
                gradient = self._gradient(np.concatenate([features[i] for i in chosen]), first, labels[chosen])
                for name, (mean, square) in moments.items():
                    g = gradient[name] + 1e-4 * self.weights[name]
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    self.weights[name] -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def held_out(part: int = HELD_OUT_PART):
    """Whether a document is kept from training, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % part == 0


def train_net(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, passages: int = SAMPLE_PASSAGES) -> PassageNet:
    """Net trained on at most ``sample`` labelled documents, those with the least hash of their id.

    Of a long document ``passages`` evenly spread passages are learned from, and of
    rows with the same id one.  Scoring always uses all passages.
    Held-out documents and rows without a label are not used.  With no labelled
    document at all the net stays untrained.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    chosen = kept(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            features, first = passage_features(block.column("text"))
            packed = [features[np.linspace(a, b - 1, min(b - a, passages), dtype=int)].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("quality"), pa.array(packed)], names=["doc_id", "quality", "packed"])

    texts = docs.select("doc_id", "text").join(small_side(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    found = texts.mapInArrow(run, "doc_id long, quality int, packed binary")
    rows = sorted(found.groupBy("doc_id").agg(F.max(F.struct("quality", "packed")).alias("_one")).select("doc_id", "_one.*").collect())
    net = PassageNet()
    if rows:
        features = [np.frombuffer(row["packed"], np.float32).reshape(-1, N_FEATURES) for row in rows]
        net.train(features, np.array([row["quality"] for row in rows], np.float32))
    return net


def with_quality(docs: DataFrame, net: PassageNet, columns: list[str] | None = None) -> DataFrame:
    """The given columns (all by default) and ``score``, the chance of good quality, from every passage of the text.

    A null or empty text is scored as one passage without words.
    """
    columns = [c for c in columns or docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            score = net.forward(*passage_features(block.column("text")))[0]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in columns), pa.array(score.astype(np.float64))], names=[*columns, "score"])

    schema = docs.select(*columns).schema.add("score", "double")
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    net = train_net(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = with_quality(docs, net, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
