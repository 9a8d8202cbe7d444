"""Scoring texts with a log-bilinear neural language model.

The model predicts a word from the two before it: the context words' vectors,
each scaled per position, are added up and multiplied with the vectors of all
words it knows. It is trained by noise-contrastive estimation, which tells
real next words from words drawn by frequency and so needs no normalising
sum; every task trains on its own part of the training texts and the tasks'
weights are averaged, for a few rounds. Scoring does normalise, in two steps:
words of similar frequency form a class, and a word's probability is that of
its class times that of the word within the class, both from the context. So a
word costs as many products as there are classes and words in its own class,
not as many as there are words.

The model knows the ``SYMBOLS`` most frequent words. All others share one
symbol, whose probability is divided among them by their smoothed counts, so
the probabilities of all words, seen or not, still add up to one.

Counts come from every training text. The ``FREQUENT`` most frequent words
travel with the tasks; the rest, rare by construction, are looked up by a join.

Odd input: a null or wordless text is scored as its end token alone; texts of any
length are scored whole; columns other than the id and the text are not read, so
their names can't clash; an empty table gives an empty result; a null id
counts as the empty id and belongs to the training texts; repeated rows are
scored one by one; with no training text, every word has the same probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.ranking import kth_largest
from touchline.llm.texts import encoded_texts, slices
from touchline.sources.store import stable

END = b""  # the token after a text's last word; no word is empty
SYMBOLS = 20_000
CLASS_GROWTH = 4  # words by which each class is larger than the one before
FREQUENT = 200_000
MOST_COUNTED = 500_000  # distinct words a task counts before passing them on
WIDTH = 16
NOISE = 32
MINIBATCH = 8192
SCORED_AT_ONCE = 65_536
BLOCK = 1024
LARGEST_SCORE = 60.0
ROW = 32  # weights in one row on their way to the average


def held_out(id: Column) -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.coalesce(id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(docs[text].cast("string").alias("text"))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``count`` over all texts; the end token is the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()))], ["word", "count"])

        for batch in chain.from_iterable(map(slices, batches)):
            for content in encoded_texts(batch.column("text")):
                counts.update(tokens(content))
                if len(counts) > MOST_COUNTED:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    partial = _texts(docs, text).mapInArrow(run, "word string, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Frequent words in order of count; the first ``symbols`` are the model's own."""

    def __init__(self, words: list[bytes], counts: list[int], symbols: int):
        self.number = {word: n for n, word in enumerate(words)}
        # The last entry stands for words outside the list.
        self.log_counts = np.log10(np.array([*counts, 0.5]) + 0.5)
        self.log_counts[-1] = 0.0
        self.symbols = min(symbols, len(words))
        self.other = self.symbols  # the symbol shared by all other words
        self.end = self.number.get(END, self.other)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Place in the list of each word, -1 outside it."""
        number = self.number.get
        return np.array([number(word, -1) for word in words], np.int64)

    def to_symbols(self, numbers: np.ndarray) -> np.ndarray:
        return np.where((numbers < 0) | (numbers >= self.symbols), self.other, numbers)

    def contexts(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols one and two before; a text begins after the end of another."""
        padded = np.concatenate(([self.end, self.end], symbols))
        return padded[1:-1], padded[:-2]


def _scores(predicted: np.ndarray, chosen: np.ndarray, vectors: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Score of one chosen place per row."""
    return np.einsum("ij,ij->i", predicted, vectors[chosen]) + bias[chosen]


def _log_sums(predicted: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log of each row's sum of exponential scores, in blocks small enough for the processor's cache."""
    result, ones = np.empty(len(predicted), np.float32), np.ones(len(places), np.float32)
    for start in range(0, len(predicted), BLOCK):
        scores = predicted[start : start + BLOCK] @ places.T
        np.exp(scores, out=scores)
        result[start : start + BLOCK] = scores @ ones
    return np.log(result)


class LogBilinear:
    """Weights: word vectors as context and as target, class vectors, position scales and biases.

    Words come in order of frequency and neighbours form a class, the larger the
    rarer they are; the last word, which stands for all others, is one by itself.
    """

    def __init__(
        self,
        size: int,
        frequency: np.ndarray,
        width: int = WIDTH,
        growth: int = CLASS_GROWTH,
        seed: int = 5,
    ):
        rng = np.random.default_rng(seed)
        starts = growth * np.arange(size) * np.arange(1, size + 1) // 2
        self.edges = np.array([*starts[starts < size - 1], size - 1, size])
        self.class_of = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        self.context = rng.normal(0, 0.1, (size, width)).astype(np.float32)
        self.target = rng.normal(0, 0.1, (size, width)).astype(np.float32)
        self.classes = np.zeros((len(self.edges) - 1, width), np.float32)
        self.scale = np.ones((2, width), np.float32)
        # Starting from the words' frequencies leaves only the context to learn.
        self.frequency = frequency / frequency.sum()
        self.bias = np.log(self.frequency).astype(np.float32)
        self.class_frequency = np.add.reduceat(self.frequency, self.edges[:-1])
        self.class_bias = np.log(self.class_frequency).astype(np.float32)

    @property
    def weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self._parts()])

    @weights.setter
    def weights(self, flat: np.ndarray) -> None:
        at = 0
        for part in self._parts():
            part[...] = flat[at : at + part.size].reshape(part.shape)
            at += part.size

    def _parts(self) -> list[np.ndarray]:
        return [self.context, self.scale, self.target, self.bias, self.classes, self.class_bias]

    def no_slopes(self) -> list[np.ndarray]:
        return [np.zeros(part.shape, np.float32) for part in self._parts()]

    def _predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.context[one] * self.scale[0] + self.context[two] * self.scale[1]

    def log_probabilities(self, words: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word after the two words before it."""
        result = np.empty(len(words), np.float32)
        # Vectors with their bias as one more number, which predictions meet with a one.
        targets = np.column_stack([self.target, self.bias])
        classes = np.column_stack([self.classes, self.class_bias])
        longest = max(np.linalg.norm(v, axis=1).max() for v in (self.target, self.classes))
        for start in range(0, len(words), SCORED_AT_ONCE):
            part = slice(start, start + SCORED_AT_ONCE)
            predicted = self._predicted(one[part], two[part])
            # So long that an exponential would overflow, a prediction is made shorter.
            reach = np.linalg.norm(predicted, axis=1, keepdims=True) * longest
            predicted *= np.minimum(1, LARGEST_SCORE / np.maximum(reach, 1e-9))
            w, c = words[part], self.class_of[words[part]]
            logs = _scores(predicted, c, self.classes, self.class_bias)
            logs += _scores(predicted, w, self.target, self.bias)
            predicted = np.column_stack([predicted, np.ones(len(w), np.float32)])
            logs -= _log_sums(predicted, classes)
            order = np.argsort(c)
            bounds = np.searchsorted(c[order], np.arange(len(self.edges)))
            for n in np.flatnonzero(np.diff(bounds)):
                rows = order[bounds[n] : bounds[n + 1]]
                logs[rows] -= _log_sums(predicted[rows], targets[self.edges[n] : self.edges[n + 1]])
            result[part] = logs
        return result

    def train(
        self,
        words: np.ndarray,
        one: np.ndarray,
        two: np.ndarray,
        rng: np.random.Generator,
        squares: list[np.ndarray],
        rate: float,
    ) -> None:
        """One pass of noise-contrastive estimation in shuffled minibatches.

        Words and classes each learn to tell real from drawn ones. ``squares``
        holds the squared slopes so far; they scale each weight's steps.
        """
        order = rng.permutation(len(words))
        by_word = (self.target, self.bias, self.frequency)
        by_class = (self.classes, self.class_bias, self.class_frequency)
        for start in range(0, len(order), MINIBATCH):
            chosen = order[start : start + MINIBATCH]
            chosen = chosen[np.argsort(words[chosen])]  # brings equal words and classes together
            w, a, b = words[chosen], one[chosen], two[chosen]
            before = (self.context[a], self.context[b])
            predicted = before[0] * self.scale[0] + before[1] * self.scale[1]
            to_predicted, *word_slopes = _contrast(predicted, w, *by_word, rng)
            more, *class_slopes = _contrast(predicted, self.class_of[w], *by_class, rng)
            to_predicted += more
            contexts = np.concatenate([to_predicted * self.scale[0], to_predicted * self.scale[1]])
            scales = np.stack([np.einsum("ij,ij->j", to_predicted, context) for context in before])
            at = np.concatenate([a, b])
            by_context = np.argsort(at)
            slopes = (_sums(at[by_context], contexts[by_context]), ([0, 1], scales), *word_slopes, *class_slopes)
            for part, (used, slope), past in zip(self._parts(), slopes, squares):
                slope = slope / len(chosen)
                past[used] += slope**2
                part[used] += rate * slope / np.sqrt(past[used] + 1e-10)


def _sums(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places of the sorted ``at``, and the sum of the ``rows`` that belong to each."""
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return at[starts], np.add.reduceat(rows, starts, axis=0)


def _contrast(
    predicted: np.ndarray,
    real: np.ndarray,
    vectors: np.ndarray,
    bias: np.ndarray,
    frequency: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, tuple, tuple]:
    """Slopes of ``predicted``, ``vectors`` and ``bias`` for telling ``real`` (sorted) from drawn places."""
    noise = np.searchsorted(np.cumsum(frequency), rng.random(NOISE)).clip(max=len(frequency) - 1)
    expected = np.log(NOISE * frequency).astype(np.float32)
    true = _scores(predicted, real, vectors, bias - expected)
    false = predicted @ vectors[noise].T + (bias - expected)[noise]
    up = 1 / (1 + np.exp(true))  # how far real places are from being told as such
    down = -1 / (1 + np.exp(-false))
    used, to_vectors = _sums(real, up[:, None] * predicted)
    to_bias = _sums(real, up)[1]
    at, place = np.unique(np.concatenate([used, noise]), return_inverse=True)
    vector_slopes = np.zeros((len(at), predicted.shape[1]), np.float32)
    bias_slopes = np.zeros(len(at), np.float32)
    np.add.at(vector_slopes, place, np.concatenate([to_vectors, down.T @ predicted]))
    np.add.at(bias_slopes, place, np.concatenate([to_bias, down.sum(axis=0)]))
    return up[:, None] * vectors[real] + down @ vectors[noise], (at, vector_slopes), (at, bias_slopes)


def _batch_symbols(batch: pa.RecordBatch, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    parts = []
    for content in encoded_texts(batch.column("text")):
        symbols = vocabulary.to_symbols(vocabulary.numbers(tokens(content)))
        parts.append((symbols, *vocabulary.contexts(symbols)))
    return tuple(map(np.concatenate, zip(*parts)))


def trained(
    docs: DataFrame, vocabulary: Vocabulary, model: LogBilinear, rounds: int = 1, rate: float = 0.1
) -> LogBilinear:
    """``model`` after ``rounds`` over all texts of ``docs``.

    A task returns its weights in rows of ``ROW`` numbers; their averages,
    weighted by the tokens seen, are as many as the model has weights.
    """
    small = _small(vocabulary)
    columns = [f"weight{n}" for n in range(ROW)]
    for turn in range(rounds):

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(turn)
            squares = model.no_slopes()
            seen = 0
            for whole in batches:
                for batch in slices(whole):
                    words, one, two = _batch_symbols(batch, small)
                    model.train(words, one, two, rng, squares, rate / (1 + turn))
                    seen += len(words)
            if seen:
                flat = model.weights
                rows = np.pad(flat, (0, -len(flat) % ROW)).reshape(-1, ROW)
                yield pa.RecordBatch.from_arrays(
                    [np.arange(len(rows)), np.full(len(rows), seen), *np.ascontiguousarray(rows.T)],
                    ["place", "seen", *columns],
                )

        parts = _texts(docs, "text").mapInArrow(
            run, ", ".join(["place long", "seen long", *[f"{name} float" for name in columns]])
        )
        means = [(F.sum(F.col(name) * F.col("seen").cast("double")) / F.sum("seen")).alias(name) for name in columns]
        rows = parts.groupBy("place").agg(*means).toPandas().sort_values("place")
        if len(rows):
            model.weights = rows[columns].to_numpy().ravel()[: len(model.weights)]
    return model


def _small(vocabulary: Vocabulary) -> Vocabulary:
    """The model's own words alone, which is all that training looks up."""
    words = sorted(vocabulary.number, key=vocabulary.number.__getitem__)[: vocabulary.symbols]
    return Vocabulary(words, [0] * len(words), vocabulary.symbols)


SCORED = (
    "n_tokens long, n_known long, n_other long, log_counts double, "
    "log_other double, log_symbols double, rare array<string>"
)


def _score_text(
    words: list[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, object]]:
    """Symbols, the ones one and two before each, and the sums over the frequent words."""
    numbers = vocabulary.numbers(words)
    symbols = vocabulary.to_symbols(numbers)
    other = symbols == vocabulary.other
    logs = vocabulary.log_counts[numbers]
    rare = np.flatnonzero(numbers < 0).tolist()
    return (
        symbols,
        *vocabulary.contexts(symbols),
        {
            "n_tokens": len(words),
            "n_known": len(words) - len(rare),
            "n_other": int(other.sum()),
            "log_counts": float(logs.sum()),
            "log_other": float(logs[other].sum()),
            "rare": [words[at].decode("utf-8") for at in rare],
        },
    )


def _symbol_scores(model: LogBilinear, symbols: tuple, one: tuple, two: tuple) -> list[float]:
    """Sum of log10 probabilities per text."""
    logs = model.log_probabilities(*map(np.concatenate, (symbols, one, two))).astype(np.float64)
    starts = np.cumsum([0, *map(len, symbols[:-1])])
    return (np.add.reduceat(logs, starts) / np.log(10)).tolist()


def _partly_scored(
    docs: DataFrame, vocabulary: Vocabulary, model: LogBilinear, id: str, text: str
) -> DataFrame:
    rows = docs.select(docs[id].alias("id"), docs[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    wanted = StructType.fromDDL(SCORED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(wanted)
        for whole in batches:
            for batch in slices(whole):
                texts = encoded_texts(batch.column("text"))
                *known, sums = zip(*(_score_text(tokens(t), vocabulary) for t in texts))
                scores = _symbol_scores(model, *known)
                columns = {name: [s.get(name) for s in sums] for name in types.names} | {"log_symbols": scores}
                arrays = [pa.array(columns[f.name], f.type) for f in types]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *arrays], ["id", *types.names]
                )

    return rows.mapInArrow(run, f"id {kind}, {SCORED}")


def scored(docs: DataFrame, id: str = "doc_id", text: str = "text", rounds: int = 1) -> DataFrame:
    """Every text's score by the model and by single-word counts, both learned from the training texts."""
    training = docs.where(~held_out(docs[id])).select(docs[text].alias("text"))
    counts = stable(word_counts(training))
    totals = counts.agg(F.sum("count"), F.count("word")).first()
    all_tokens, distinct = totals[0] or 0, totals[1]
    frequent = counts
    if distinct > FREQUENT:  # fewer words than that have a higher count than the last of them
        frequent = counts.where(F.col("count") > kth_largest(counts, "count", FREQUENT))
    top = frequent.toPandas().sort_values(["count", "word"], ascending=[False, True])
    vocabulary = Vocabulary([w.encode("utf-8") for w in top["word"]], top["count"].tolist(), SYMBOLS)

    own = top["count"].to_numpy()[: vocabulary.symbols]
    other_tokens, other_distinct = all_tokens - int(own.sum()), distinct - vocabulary.symbols
    frequency = np.array([*own, other_tokens + 0.5], np.float64)
    model = LogBilinear(vocabulary.symbols + 1, frequency)
    model = trained(training, vocabulary, model, rounds)

    marked = _partly_scored(docs, vocabulary, model, id, text)
    marked = stable(marked.withColumn("row", F.monotonically_increasing_id()))
    rare = marked.select("row", F.explode("rare").alias("word"))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("log_rare"),
        F.count("count").alias("known_rare"),
    )
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    per_token = float(np.log10(all_tokens + 0.5 * (distinct + 1)))
    per_other = float(np.log10(other_tokens + 0.5 * (other_distinct + 1)))
    return (
        marked.drop("rare")
        .join(found, "row", "left")
        .select(
            F.col("id").alias(id),
            held_out(F.col("id")).alias("held_out"),
            "n_tokens",
            (F.col("n_known") + F.coalesce("known_rare", F.lit(0))).alias("n_known"),
            F.lit(all_tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") + log_rare - F.col("n_tokens") * per_token).alias("base_score"),
            (
                F.col("log_symbols") + F.col("log_other") + log_rare - F.col("n_other") * per_other
            ).alias("score"),
        )
    )
