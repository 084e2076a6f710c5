"""Toxicity scores of whole texts by a small recurrent network.

A bidirectional gated recurrent network reads windows of words. A word enters
as the sum of a word vector and the mean of its character n-gram vectors, both
by hash, so unseen forms of a known stem are recognised. Attention pools the
states of a window into one logit, and a text scores as its highest window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a window, and words from one window's start to the next.
WINDOW, STEP = 16, 8
#: Size of word inputs and of each direction's state.
INPUT, STATE = 12, 8
#: Hash buckets of word vectors, and after them of character n-grams.
WORDS, GRAMS = 2**14, 2**15
#: Bytes of a word read at once; longer ones count as several words.
WIDTH = 24
#: Lengths of character n-grams, a mark at either end of the word included.
SPANS = (3, 4, 5)
#: Labelled texts used for training, at most, of each class and in characters.
MOST_TOXIC, MOST_CLEAN, MOST_CHARS = 800, 1_200, 20_000
#: Bytes of text scored at once in a task.
HELD = 1_500_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, in pieces of ``WIDTH`` bytes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if max(map(len, words), default=0) <= WIDTH:
        return words
    return [word[i : i + WIDTH] for word in words for i in range(0, len(word), WIDTH)]


def features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of each word (the word itself, then its n-grams) and
    their weights. Unused places have weight 0."""
    parts = [_features(words[at : at + 5000]) for at in range(0, max(len(words), 1), 5000)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = np.zeros((len(words), WIDTH + 2), np.uint64)
    letters[:, 0] = 1
    letters[:, 1:-1] = words.astype(f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
    sizes = (letters > 0).sum(axis=1)
    letters[np.arange(len(words)), sizes] = 2
    prime = np.uint64(0x9E3779B97F4A7C15)
    whole = np.zeros(len(words), np.uint64)
    for k in range(WIDTH + 2):
        whole = (whole ^ letters[:, k]) * prime
    numbers, weights = [(whole >> np.uint64(40)) % np.uint64(WORDS)], [np.ones(len(words))]
    grams = letters.copy()
    known = np.maximum(sum(np.maximum(sizes + 1 - span + 1, 0) for span in SPANS), 1)
    for k in range(1, max(SPANS)):
        grams = (grams[:, :-1] * prime) ^ letters[:, k:]
        if k + 1 in SPANS:
            mixed = ((grams * prime) >> np.uint64(40)) % np.uint64(GRAMS) + np.uint64(WORDS)
            inside = np.arange(mixed.shape[1])[None, :] + k <= sizes[:, None]
            numbers += list(mixed.T)
            weights += list((inside / np.sqrt(known)[:, None]).T)
    return np.array(numbers, np.int32).T, np.array(weights, np.float32).T


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Network:
    """The network's parameters, its scores and its gradients."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed).normal
        shape = {
            "vectors": (WORDS + GRAMS, INPUT), "blank": (INPUT,),
            "in_f": (INPUT, 3 * STATE), "in_b": (INPUT, 3 * STATE), "bias_f": (3 * STATE,), "bias_b": (3 * STATE,),
            "keep_f": (STATE, 3 * STATE), "keep_b": (STATE, 3 * STATE), "attend": (2 * STATE,), "out": (2 * STATE,), "out_bias": (1,),
        }
        self.p = {name: (draw(size=size) * (0.05 if name == "vectors" else 0.3)).astype(np.float32) for name, size in shape.items()}
        self.p["out_bias"][:] = -1

    def inputs(self, numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Word inputs, a bounded number of words at once."""
        out = np.empty((len(numbers), INPUT), np.float32)
        for at in range(0, len(numbers), 5000):
            part = slice(at, at + 5000)
            out[part] = np.einsum("wk,wkd->wd", weights[part], self.p["vectors"][numbers[part]])
        return out

    def run(self, side: str, gates: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of one direction: gates (time, window, 3 * STATE) are the
        projected inputs."""
        keep, state = self.p[f"keep_{side}"], np.zeros((gates.shape[1], STATE), np.float32)
        states = np.empty((*gates.shape[:2], STATE), np.float32)
        for t in range(len(gates)) if side == "f" else range(len(gates) - 1, -1, -1):
            held = state @ keep
            both = _sigmoid(gates[t, :, : 2 * STATE] + held[:, : 2 * STATE])
            update, reset = both[:, :STATE], both[:, STATE:]
            new = np.tanh(gates[t, :, 2 * STATE :] + reset * held[:, 2 * STATE :])
            if trace is not None:
                trace.append((t, state, update, reset, new, held[:, 2 * STATE :]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over time: weights, pooled states and logits."""
        focus = states @ self.p["attend"]
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        return focus, pooled, pooled @ self.p["out"] + self.p["out_bias"]

    def logits(self, projected: tuple[np.ndarray, np.ndarray], windows: np.ndarray) -> np.ndarray:
        """Logits of windows of word numbers, from inputs projected per word."""
        out = np.empty(len(windows), np.float32)
        for at in range(0, len(windows), 2048):
            some = windows[at : at + 2048].T
            out[at : at + 2048] = self.pool(np.concatenate([self.run(side, gates[some]) for side, gates in zip("fb", projected, strict=True)], axis=2))[2]
        return out

    def project(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gate inputs per word for both directions; the last row is the blank
        that fills short windows."""
        inputs = np.concatenate([inputs, self.p["blank"][None]]).astype(np.float32)
        return inputs @ self.p["in_f"] + self.p["bias_f"], inputs @ self.p["in_b"] + self.p["bias_b"]

    def gradients(self, numbers: np.ndarray, weights: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss; windows index the words given."""
        p, inputs = self.p, self.inputs(numbers, weights)
        projected, traces = self.project(inputs), {"f": [], "b": []}
        states = np.concatenate([self.run(s, gates[windows.T], traces[s]) for s, gates in zip("fb", projected, strict=True)], axis=2)
        focus, pooled, logits = self.pool(states)
        d_logit = (_sigmoid(logits) - labels) / len(labels)
        g = {"out": pooled.T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["out"]
        d_focus = np.einsum("nh,tnh->tn", d_pooled, states)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_focus, states)
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * p["attend"]
        full = np.concatenate([inputs, p["blank"][None]])
        d_inputs = np.zeros_like(full)
        for k, s in enumerate("fb"):
            carried = np.zeros((len(labels), STATE), np.float32)
            g[f"keep_{s}"], d_word = np.zeros_like(p[f"keep_{s}"]), np.zeros((len(full), 3 * STATE), np.float32)
            for t, state, update, reset, new, held in reversed(traces[s]):
                d = carried + d_states[t, :, k * STATE : (k + 1) * STATE]
                d_new = d * (1 - update) * (1 - new**2)
                d_gate = np.concatenate([d * (state - new) * update * (1 - update), d_new * held * reset * (1 - reset), d_new], axis=1)
                d_held = d_gate.copy()
                d_held[:, 2 * STATE :] *= reset
                g[f"keep_{s}"] += state.T @ d_held
                carried = d * update + d_held @ p[f"keep_{s}"].T
                np.add.at(d_word, windows[:, t], d_gate)
            g[f"in_{s}"], g[f"bias_{s}"] = full.T @ d_word, d_word.sum(axis=0)
            d_inputs += d_word @ p[f"in_{s}"].T
        g["blank"] = d_inputs[-1]
        g["vectors"] = np.zeros_like(p["vectors"])
        used = weights > 0
        np.add.at(g["vectors"], numbers[used], weights[used][:, None] * d_inputs[np.nonzero(used)[0]])
        return g


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows over texts that lie after each other: word
    places per window (-1 past a text's end) and the text of each. The last
    window of a text reaches its end; a text without words has a blank one."""
    counts = 1 + np.maximum(-(-(lengths - WINDOW) // STEP), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = nth[:, None] * STEP + np.arange(WINDOW)
    return np.where(inside < lengths[text][:, None], (np.cumsum(lengths) - lengths)[text][:, None] + inside, -1), text


def train(texts: list[str], labels: np.ndarray, steps: int = 300) -> Network:
    """Fits the network on labelled texts.

    Only whole texts have labels, so each round takes, from every text, the
    windows that the network finds most suspicious and one at random. Vectors
    start from how much more often toxic texts hold their word or n-gram, which
    points the first round at telling windows.
    """
    network, rng = Network(), np.random.default_rng(11)
    if not len(texts) or labels.min() == labels.max():
        network.p["out"][:] = 0
        network.p["out_bias"][:] = 2 if len(labels) and labels.min() else -2
        return network
    split = [words_of(text) for text in texts]
    lengths = np.array([len(words) for words in split])
    vocabulary, words = np.unique(np.array([w for words in split for w in words] or [b""], f"S{WIDTH}"), return_inverse=True)
    numbers, weights = features(vocabulary)
    seen = np.zeros((2, WORDS + GRAMS))
    ends = np.cumsum(lengths)
    for end, n, label in zip(ends, lengths, labels, strict=True):
        own = np.unique(words[end - n : end])
        seen[int(label), np.unique(numbers[own][weights[own] > 0])] += 1
    toxic = labels.sum()
    odds = np.log((seen[1] + 0.1) / (toxic + 0.2)) - np.log((seen[0] + 0.1) / (len(labels) - toxic + 0.2))
    network.p["vectors"][:, 0] = 0.3 * np.where(seen.sum(axis=0) > 1, np.clip(odds, -1, 4), 0)
    places, text = windows_of(lengths)
    windows = np.where(places >= 0, words[places], len(vocabulary))
    suspicion = np.append(network.inputs(numbers, weights)[:, 0], 0)[windows].max(axis=1)
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in network.p.items()}
    step = 0
    while step < steps:
        if step:
            suspicion = network.logits(network.project(network.inputs(numbers, weights)), windows)
        ranked = np.lexsort((-suspicion, text))
        place = np.arange(len(text)) - np.searchsorted(text[ranked], text[ranked])
        taken = ranked[place < np.where(labels[text[ranked]] > 0, 1, 2)]
        clean = np.flatnonzero(labels[text] == 0)
        taken = np.concatenate([taken, rng.choice(clean, min(len(clean), len(taken)), replace=False)])
        rng.shuffle(taken)
        for at in range(0, len(taken), 128):
            some = taken[at : at + 128]
            own, local = np.unique(windows[some], return_inverse=True)
            local = local.reshape(len(some), WINDOW)
            own = own[own < len(vocabulary)]
            gradients = network.gradients(numbers[own], weights[own], np.minimum(local, len(own)), labels[text[some]].astype(np.float32))
            step += 1
            for name, g in gradients.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                network.p[name] -= (0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return network


def score_texts(network: Network, texts: list[str | None]) -> np.ndarray:
    """Score of each whole text, 0 to 1: that of its highest window."""
    split = [words_of(text) for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    numbered: dict[bytes, int] = {}
    words = np.array([numbered.setdefault(word, len(numbered)) for words in split for word in words], np.int64)
    vocabulary = np.array(list(numbered), f"S{WIDTH}")
    places, text = windows_of(lengths)
    windows = np.where(places >= 0, np.append(words, 0)[places], len(vocabulary))
    logits = network.logits(network.project(network.inputs(*features(vocabulary))), windows)
    return _sigmoid(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts)))).astype(np.float64))


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training: crc32(doc_id) mod 5 = 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> Network:
    """Trains on a bounded sample, in hash order, of the documents with a
    label that are not held out; texts of over ``MOST_CHARS`` are passed over."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("key"))
    sample = usable.where("toxic = 1").orderBy("key").limit(MOST_TOXIC).union(usable.where("toxic = 0").orderBy("key").limit(MOST_CLEAN))
    chosen = docs.select("doc_id", "text").where(F.char_length("text") <= MOST_CHARS).join(F.broadcast(sample), "doc_id")
    rows = sorted(chosen.select("key", "doc_id", "toxic", "text").collect())
    return train([row["text"] for row in rows], np.array([row["toxic"] for row in rows], np.int64))


def _scored(network: Network, batch: pa.RecordBatch, text: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch of bounded text, with the scores of their rows."""
    if not batch.num_rows:
        return
    chars = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)))
    starts = np.flatnonzero(np.diff(chars // HELD, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        part = batch.slice(start, end - start)
        yield part, score_texts(network, part.column(text).to_pylist())


def toxicity_scores(docs: DataFrame, network: Network) -> DataFrame:
    """Scores every whole text of ``docs(doc_id, text)`` over all its
    overlapping windows. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from 0.5 on). NULL counts as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, scores in _scored(network, batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, network: Network) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, scores in _scored(network, batch, batch.schema.get_field_index("text")):
                yield part.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(keep, docs.schema)
